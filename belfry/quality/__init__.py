"""Data tests and load monitoring. A check returns its failing rows and passes if there are none."""

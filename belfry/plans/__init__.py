"""The model dependency graph, and the builds that write and test its tables."""

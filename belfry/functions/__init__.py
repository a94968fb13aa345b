"""Column expressions for text, spreadsheet cells, JSON attributes, dates and ratios.

All expressions use built-in Spark functions, tolerate malformed input, and are independent of
the session time zone and ANSI mode.
"""

"""Domain-agnostic operators that take DataFrames and column names.

All operators return exact results and keep work distributed when keys are heavily skewed.
"""

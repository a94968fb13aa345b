"""Dimensions, facts and marts, each a function from DataFrames to a DataFrame."""

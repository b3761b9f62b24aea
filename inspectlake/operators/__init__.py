"""Generic operators: column lists in, DataFrames out."""

"""Table-valued operators: each takes DataFrames and returns a DataFrame."""

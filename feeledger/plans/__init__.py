"""Domain jobs: each takes DataFrames (or a data folder) and returns a DataFrame."""

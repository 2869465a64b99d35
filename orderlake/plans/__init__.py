"""End-to-end jobs: each function takes DataFrames (or a data folder) and returns a DataFrame."""

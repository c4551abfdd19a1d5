"""Table transformations: every operator maps DataFrames to a DataFrame."""

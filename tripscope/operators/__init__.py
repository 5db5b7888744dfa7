"""Table transformations: each takes and returns DataFrames."""

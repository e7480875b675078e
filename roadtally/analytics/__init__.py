"""Reports over the typed feeds. Each report is a function that takes DataFrames and returns a DataFrame."""

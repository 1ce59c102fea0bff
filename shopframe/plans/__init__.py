"""Shop jobs over a data folder: each reads the raw tables and returns a DataFrame."""

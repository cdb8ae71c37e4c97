"""Jobs over the bank's tables: each reads a base folder and returns a DataFrame."""

"""Jobs: each reads the fleet's tables from a folder, runs operators and returns a DataFrame."""

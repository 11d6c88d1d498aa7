"""Jobs: each reads the source tables under a folder and returns one result DataFrame."""

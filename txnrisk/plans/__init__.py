"""End-to-end jobs: each reads the feed tables from a folder and returns a DataFrame."""

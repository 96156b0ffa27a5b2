"""Named jobs: each takes a Spark session and a table folder (or catalog) and returns a DataFrame."""

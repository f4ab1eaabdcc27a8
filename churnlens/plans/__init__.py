"""Named jobs over the HR tables: each takes (spark, tables_dir) and returns a DataFrame."""

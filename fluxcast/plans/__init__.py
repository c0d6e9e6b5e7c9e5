"""End-to-end jobs. Each public job takes (spark, folder) and returns a DataFrame; the folder
holds the raw exports as ``<table>.parquet``."""

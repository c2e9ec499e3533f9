"""Report and analysis jobs. Each public job takes (spark, data_dir)."""

"""Ready-made jobs: each takes a SparkSession and the folder holding the service's
tables (``line_records``, ``count_changelog``, ``consumer_offsets``,
``watch_words``, one Parquet table each) and returns a DataFrame."""

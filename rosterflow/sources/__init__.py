"""Sources: Parquet datasets, keyword seed records and roster workbooks."""

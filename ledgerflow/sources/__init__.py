"""Reading delivered CSV files and stored tables, and storing layers as Parquet versions or JDBC tables."""

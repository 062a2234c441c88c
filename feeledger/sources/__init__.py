"""Reading and writing the stored tables: Parquet datasets, JDBC extracts and versioned outputs."""

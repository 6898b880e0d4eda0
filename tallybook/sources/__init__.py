"""Sources for the raw tables: a folder of Parquet tables, the Spark catalog or a database."""

"""Ready-made jobs, one function per named query, each taking a Spark session
and the folder of landed tables, with DuckDB reference SQL beside them."""

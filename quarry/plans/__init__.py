"""Named jobs over the project's tables. Each is ``job(spark, tables_dir) -> DataFrame``."""

"""One function per query: (spark, tables_folder) -> DataFrame."""

"""Output sinks: directories of plain Parquet, CSV or JSON tables with atomic commits."""

"""Table-in, table-out jobs of the pipeline."""

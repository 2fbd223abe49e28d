"""Jobs and named queries that read the tables and call the operators."""

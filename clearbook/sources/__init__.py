"""Table schemas, typed readers and report CSV export and import."""

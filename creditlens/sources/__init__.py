"""Sources and sinks: source tables, the versioned table store, landing CSV files."""

"""Table-to-table batch jobs. Each is safe to rerun, including after a crash."""

"""Table-level operators: the report transform, validation checks and run-log analyses."""

"""I/O for schema-validated inputs, warehouse tables, stream replay and shared scratch storage."""

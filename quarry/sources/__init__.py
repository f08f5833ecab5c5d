"""Table readers with declared schemas and file-format helpers."""

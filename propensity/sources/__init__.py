"""I/O for tables, raw JSON, exports, reports, persisted state and scratch storage."""

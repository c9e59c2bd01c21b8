"""Data I/O: schemas, file formats, stored tables and the shared working directory."""

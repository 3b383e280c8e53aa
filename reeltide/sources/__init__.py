"""File I/O for table directories, stored Parquet tables and JSON Lines."""

"""Readers and writers for table directories, raw file directories and tables appended in batches."""

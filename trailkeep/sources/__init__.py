"""I/O for input tables, log files, scratch folders and atomic commits."""

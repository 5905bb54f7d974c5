"""Versioned tables: row history, point-in-time reads, repairs, merges, purges and backups."""

"""Jobs that handle data subject requests."""

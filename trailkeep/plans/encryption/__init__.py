"""Jobs that encrypt data at rest."""

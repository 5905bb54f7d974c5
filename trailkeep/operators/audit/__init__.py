"""Audit trail capture, validation, archiving, loading and reporting."""

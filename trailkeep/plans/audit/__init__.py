"""Audit trail jobs."""

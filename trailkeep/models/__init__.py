"""Models trained on the audit trail: risk scores, session anomalies, peer groups and roles."""

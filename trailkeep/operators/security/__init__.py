"""Database security: vulnerability checks, remediation, permissions, encryption keys and usage."""

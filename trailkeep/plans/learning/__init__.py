"""Jobs that train models on the audit trail and save them."""

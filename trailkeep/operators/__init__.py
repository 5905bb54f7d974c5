"""Batch operators: DataFrame transformations and the tables they maintain."""

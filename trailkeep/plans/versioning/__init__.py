"""Jobs for the versioned person table."""

"""Composite jobs of the mart and the catalogue of named queries."""

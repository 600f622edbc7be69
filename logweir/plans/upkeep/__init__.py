"""Maintenance of landed tables."""

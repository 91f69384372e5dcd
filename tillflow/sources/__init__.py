"""Readers: source tables, stored marts, document dumps and SQL databases."""

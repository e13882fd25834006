"""Readers for raw feeds, uploaded files and seed lookup tables."""

"""Schemas and transformations for the staging, curated and mart models."""

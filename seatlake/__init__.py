"""A layered, incrementally updated data warehouse for a shared-flight seat marketplace."""

__version__ = "0.1.0"

"""Structured Streaming versions of the models that must follow arriving data."""

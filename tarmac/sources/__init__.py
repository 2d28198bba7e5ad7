"""Declared schemas, readers and stage writes."""

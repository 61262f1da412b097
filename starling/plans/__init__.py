"""Pipelines and reports composed from the generic operators."""

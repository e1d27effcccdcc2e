"""Pipelines and table-folder entry points."""

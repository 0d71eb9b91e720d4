"""Pipelines that chain several jobs into one command."""

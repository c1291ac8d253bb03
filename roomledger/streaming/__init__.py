"""Continuous loading of submitted records with Structured Streaming."""

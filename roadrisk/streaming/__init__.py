"""Incremental builds from report lines arriving as a stream of published versions."""

"""Batch operators: ``DataFrame -> DataFrame`` functions over event-time tables."""

"""Readers for the landed tables and parsers for their JSON, HTML and log content."""

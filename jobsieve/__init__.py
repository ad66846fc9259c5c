"""Spark jobs that turn landed job-board pages, cards and run events into clean positions."""

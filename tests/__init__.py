"""Tests for the jobsieve package."""

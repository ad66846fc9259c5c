"""Structured Streaming jobs for the card, run event and apply attempt feeds."""

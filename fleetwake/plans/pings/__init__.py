"""Batch processing of the message topic: validation, speeds, live status and message health."""

"""Validation and ingestion of uploaded files, with error reports for their senders."""

"""Readers and writers: the upload tables, staging tables, CSV bodies and files."""

"""Readers for table files, text dumps, relational databases and archived bulk requests."""

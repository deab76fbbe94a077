"""Readers for the back-office tables and the raw JSON export files."""

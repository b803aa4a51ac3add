"""Readers for tables, message-queue records, text logs and CSV files."""

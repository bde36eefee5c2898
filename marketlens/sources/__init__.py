"""Readers and writers: files, catalog tables, JDBC and typed CSV loads."""

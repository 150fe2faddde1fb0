"""Readers and writers: landing exports, catalog tables, JDBC sources."""

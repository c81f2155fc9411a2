"""Readers and writers: stored tables, files, JDBC and the paged feed."""

"""Readers and writers: stored tables, the CSV feed, lake folders and JDBC databases."""

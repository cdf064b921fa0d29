"""Readers and writers: the clinic's source tables, JDBC, and the warehouse folders."""

"""Readers and writers: trip files, CSV, stored tables, raw layer, landing, JDBC."""

"""Readers and writers: landing zone, processed and quarantine zones, tables, JDBC."""

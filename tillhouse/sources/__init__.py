"""Schemas, input files and the stored tables that jobs read and write."""

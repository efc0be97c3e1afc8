"""Batch jobs that read stored input, apply operators, write a table and report the results."""

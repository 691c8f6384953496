"""Readers, writers and generators for tables, workloads, selections and the timing log."""

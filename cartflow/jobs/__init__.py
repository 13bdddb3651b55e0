"""Batch jobs that read tables, apply operators and write the results. Every job is safe to rerun."""

"""Batch jobs that combine operators to update stored tables. All are safe to rerun."""

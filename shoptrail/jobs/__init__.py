"""Batch jobs that maintain stored results and are safe to rerun."""

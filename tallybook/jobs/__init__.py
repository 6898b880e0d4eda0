"""Batch jobs that read a source, run operators and publish the results. All are safe to rerun."""

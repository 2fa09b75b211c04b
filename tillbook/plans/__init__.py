"""Batch jobs that read folders, run operators and publish the results."""

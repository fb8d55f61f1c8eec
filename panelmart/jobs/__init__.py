"""Batch jobs that write to the given storage paths and return a summary of the run."""

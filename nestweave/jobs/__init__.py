"""Batch jobs that read from and write to storage and can be rerun after an interruption."""

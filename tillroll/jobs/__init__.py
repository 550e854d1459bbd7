"""Batch jobs that read input directories, apply plans and update stored tables."""

"""Batch jobs that chain operators and stores into restartable units of work."""

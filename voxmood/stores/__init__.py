"""Persistent stores for a project's catalog, feature sets, models and runs."""

"""Runnable jobs: read a folder of raw landing tables, run operators, store and return results."""

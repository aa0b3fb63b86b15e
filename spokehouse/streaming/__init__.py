"""Restartable streaming jobs that incrementally update tables as hires and updates arrive."""

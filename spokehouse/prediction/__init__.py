"""Deterministic models trained on the hire data."""

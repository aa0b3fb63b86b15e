"""Shared pytest fixtures for the text operator tests."""

import pytest

from spokehouse.llm import line_dedup


@pytest.fixture
def compared_lines(monkeypatch):
    """Record how many line pairs each line dedup pass compares by edit distance."""
    original_similar = line_dedup._similar
    pair_counts = []

    def similar_spy(pairs, **kwargs):
        pair_counts.append(pairs.count())
        return original_similar(pairs, **kwargs)

    monkeypatch.setattr(line_dedup, "_similar", similar_spy)
    return pair_counts

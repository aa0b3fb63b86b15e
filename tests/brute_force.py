"""Brute-force reference implementations shared by several tests."""

import math
from collections.abc import Iterable, Sequence


def edit_distance(a: str, b: str) -> int:
    """Return the Levenshtein distance between two strings."""
    prev_row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        row = [i]
        for j, char_b in enumerate(b):
            row.append(
                min(prev_row[j + 1] + 1, row[j] + 1, prev_row[j] + (char_a != char_b))
            )
        prev_row = row
    return prev_row[-1]


def components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        if low != high:
            labels = {
                node: low if label == high else label for node, label in labels.items()
            }
    return labels


def great_circle_km(origin: Sequence[float], destination: Sequence[float]) -> float:
    """Compute the great-circle distance between two (lat, lon) points from their chord length."""

    def unit_vector(position):
        lat, lon = map(math.radians, position)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    chord = math.dist(unit_vector(origin), unit_vector(destination))
    return 111.045 * math.degrees(2 * math.asin(chord / 2))

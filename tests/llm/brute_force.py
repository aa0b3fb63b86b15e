"""Brute-force reference implementations of the corpus operators."""

import re
import string
from collections import Counter, defaultdict
from itertools import combinations

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text):
    return re.findall(
        r"[^\x20\x09-\x0d]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )


def split_alphanumeric_words(text):
    return re.findall(r"[^\W_]+", (text or "").lower())


def find_connected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    labels = {node: node for node in nodes}
    while pending_edges := [(a, b) for a, b in edges if labels[a] != labels[b]]:
        for a, b in pending_edges:
            labels[a] = labels[b] = min(labels[a], labels[b])
    return labels


def without_repeats(rows, length):
    """Yield each row's id, its duplicate substring spans, and the bytes left after removing them."""
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    windows = [
        [c[i : i + length] for i in range(len(c) - length + 1)] for _, c in contents
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    for (doc_id, content), doc_windows in zip(contents, windows):
        mask = bytearray(len(content))
        for i, window in enumerate(doc_windows):
            if counts[window] > 1:
                mask[i : i + length] = b"x" * length
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        yield doc_id, spans, bytes(
            byte for byte, is_duplicate in zip(content, mask) if not is_duplicate
        )


def build_shingles(text, width=5):
    words = split_on_whitespace(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def find_jaccard_pairs(rows, width=5, threshold_pct=80):
    """Return the Jaccard similarity of each document pair at or above the threshold."""
    shingle_sets = {
        doc_id: build_shingles(text, width) for doc_id, text in sorted(rows)
    }
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    unions = {
        (a, b): len(shingle_sets[a]) + len(shingle_sets[b]) - count
        for (a, b), count in overlaps.items()
    }
    return {
        p: overlaps[p] / unions[p]
        for p in overlaps
        if 100 * overlaps[p] >= threshold_pct * unions[p]
    }


def word_edit_distance(source_words, target_words):
    costs = list(range(len(target_words) + 1))
    for source_word in source_words:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, target_word in enumerate(target_words):
            costs.append(
                min(
                    prev_costs[i] + (source_word != target_word),
                    prev_costs[i + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def has_matching_window(text, item_text, window=13, max_substitutions=2, min_words=8):
    """Return whether any alignment of the two texts has a window with enough matching words."""
    doc_words = split_alphanumeric_words(text)
    item_words = split_alphanumeric_words(item_text)
    min_matches = max(min(len(item_words), window - max_substitutions), min_words)
    matches_by_offset = defaultdict(list)
    for doc_pos, doc_word in enumerate(doc_words):
        for item_pos, item_word in enumerate(item_words):
            if doc_word == item_word:
                matches_by_offset[doc_pos - item_pos].append(doc_pos)
    return any(
        b - a < window
        for positions in matches_by_offset.values()
        for a, b in zip(positions, positions[min_matches - 1 :])
    )

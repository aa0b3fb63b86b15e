"""Batch Viterbi segmentation of words, reusing computation across common prefixes.

Sorted words are the leaves of a trie in depth-first order. The Viterbi forward pass depends only
on preceding characters, so its results along the current branch stay valid: each word resumes the
pass at the end of the prefix it shares with the previous word.

A unigram model scores a path by the sum of its piece scores. A BPE model scores the transitions
instead: a path matches the BPE output if and only if each pair of adjacent pieces, encoded in
isolation, yields that same pair. All other transitions are invalid, leaving exactly one path.
"""

import math

import numpy as np

UNKNOWN = -1
# SentencePiece scores an out-of-vocabulary character this far below its lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_MAX_PREFIX_LENGTH = 16
_MAX_CACHE_SIZE = 500_000


class Segmenter:
    """Segments words using a vocabulary that maps each piece to its id and score."""

    def __init__(self, pieces: dict[str, tuple[int, float]], merges: bool) -> None:
        self._pieces, self._merges = pieces, merges
        self._spellings = {
            piece_id: piece for piece, (piece_id, _) in pieces.items()
        } | {UNKNOWN: ""}
        self._beginnings = {
            piece[:end] for piece in pieces for end in range(len(piece) + 1)
        }
        self._unknown_score = (
            min(score for _, score in pieces.values()) - _UNKNOWN_PENALTY
        )
        self._forget()

    def segment(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened piece ids of sorted words and the piece count per word.

        Unknown characters are encoded as ``~code_point``.
        """
        if self._remembered > _MAX_CACHE_SIZE:
            self._forget()
        buffer_size = max(map(len, words), default=0) + 1
        # Indexed by trie depth: the automaton state, and the last piece and score of the best path.
        states = [self._state("")] * buffer_size
        last_ids = [UNKNOWN] * buffer_size
        lengths = [0] * buffer_size
        scores = [0.0] * buffer_size
        is_bpe = self._merges
        reversed_ids = []
        end_offsets = []
        for word, depth in zip(words, _common_prefix_lengths(words)):
            state = states[depth]
            for character in word[depth:]:
                depth += 1
                states[depth] = state = state[0].get(character) or self._step(
                    state, character
                )
                if is_bpe:
                    for piece_id, length, _, can_follow in state[1]:
                        prev_id = last_ids[depth - length]
                        if (
                            can_follow[prev_id]
                            if prev_id in can_follow
                            else self._follows(prev_id, piece_id)
                        ):
                            break
                else:
                    best_score = -math.inf
                    for match_id, match_length, score, _ in state[1]:
                        if scores[depth - match_length] + score > best_score:
                            best_score = scores[depth - match_length] + score
                            piece_id = match_id
                            length = match_length
                    scores[depth] = best_score
                last_ids[depth], lengths[depth] = piece_id, length
            while depth:
                piece_id = last_ids[depth]
                reversed_ids.append(
                    ~ord(word[depth - 1]) if piece_id == UNKNOWN else piece_id
                )
                depth -= lengths[depth]
            end_offsets.append(len(reversed_ids))

        ends = np.array(end_offsets, np.int64)
        sizes = np.diff(ends, prepend=0)
        forward_order = np.repeat(2 * ends - sizes - 1, sizes) - np.arange(
            len(reversed_ids)
        )
        return np.array(reversed_ids, np.int32)[forward_order], sizes

    def _forget(self) -> None:
        self._states: dict[str, tuple] = {}
        self._transitions: dict[int, dict[int, bool]] = {UNKNOWN: {}}
        self._remembered = 0

    def _state(self, suffix: str) -> tuple[dict, list, str]:
        """Return the cached state for ``suffix``: its next states and the pieces ending there."""
        if suffix not in self._states:
            matches = []
            for start in range(len(suffix)):
                if entry := self._pieces.get(suffix[start:]):
                    can_follow = self._transitions.setdefault(entry[0], {})
                    matches.append(
                        (entry[0], len(suffix) - start, entry[1], can_follow)
                    )
            if suffix[-1:] not in self._pieces:
                matches.append(
                    (UNKNOWN, 1, self._unknown_score, self._transitions[UNKNOWN])
                )
            self._states[suffix] = ({}, matches, suffix)
        return self._states[suffix]

    def _step(self, state: tuple, character: str) -> tuple:
        suffix = state[2] + character
        while suffix not in self._beginnings:
            suffix = suffix[1:]
        self._remembered += 1
        state[0][character] = self._state(suffix)
        return state[0][character]

    def _follows(self, prev_id: int, next_id: int) -> bool:
        pair = [
            self._spellings[piece_id]
            for piece_id in (prev_id, next_id)
            if piece_id != UNKNOWN
        ]
        allowed = next_id == UNKNOWN or self._merged("".join(pair)) == pair
        self._remembered += 1
        self._transitions[next_id][prev_id] = allowed
        return allowed

    def _merged(self, text: str) -> list[str]:
        """Apply BPE merges until none remain, highest score first and leftmost on ties."""
        parts = list(text)
        while True:
            best_score, best_index = -math.inf, None
            for i in range(len(parts) - 1):
                entry = self._pieces.get(parts[i] + parts[i + 1])
                if entry and entry[1] > best_score:
                    best_score, best_index = entry[1], i
            if best_index is None:
                return parts
            parts[best_index : best_index + 2] = [
                parts[best_index] + parts[best_index + 1]
            ]


def _common_prefix_lengths(words: list[str]) -> list[int]:
    """Return a lower bound on the prefix length each word shares with the previous word."""
    prefixes = np.array(["", *words], f"U{_MAX_PREFIX_LENGTH}").view(np.uint32)
    prefixes = prefixes.reshape(-1, _MAX_PREFIX_LENGTH)
    is_match = (prefixes[1:] == prefixes[:-1]) & (prefixes[1:] != 0)
    is_match[:, -1] = False
    return is_match.argmin(axis=1).tolist()

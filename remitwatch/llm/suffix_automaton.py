"""A suffix automaton (Blumer et al., 1985) for vectorized greedy longest-match parsing of byte strings."""

from __future__ import annotations

import numpy as np

# Pads shorter strings. This byte never occurs in valid UTF-8.
PADDING_BYTE = 0xFF


class SuffixAutomaton:
    """Accepts exactly the substrings of a reference text, using at most two states per reference byte.

    Stored as a dense transition table in which a missing transition falls back to the root's transition and is flagged
    in the lowest bit. A traversal therefore ends a match at the first byte that cannot extend it and starts the next
    match at that byte. A byte that is not in the reference counts as its own phrase.
    """

    def __init__(self, reference: bytes):
        alphabet = sorted(set(reference))
        width = len(alphabet) + 2
        self._columns = np.full(256, width - 2, np.uint8)
        self._columns[alphabet] = np.arange(len(alphabet))
        self._columns[PADDING_BYTE] = width - 1

        transitions = _build_transitions(reference)
        states, symbols, targets = np.array(
            [
                (state, *edge)
                for state, edges in enumerate(transitions)
                for edge in edges.items()
            ]
        ).T
        table = np.zeros((len(transitions), width), np.int32)
        table[states, self._columns[symbols]] = 2 * width * targets
        table[0] |= 1
        np.copyto(table, table[0].copy(), where=table == 0)
        table[:, -1] = 0
        self._table = table.ravel()

    def count_phrases(self, byte_matrix: np.ndarray) -> np.ndarray:
        """Count the longest-match phrases in each string. Each column of ``byte_matrix`` is one string."""
        entries, phrase_counts = np.zeros((2, byte_matrix.shape[1]), np.int32)
        for row in byte_matrix:
            entries = self._table.take((entries >> 1) + self._columns.take(row))
            phrase_counts += entries & 1
        return phrase_counts


def _build_transitions(reference: bytes) -> list[dict[int, int]]:
    transitions: list[dict[int, int]] = [{}]
    suffix_links, lengths, last = [-1], [0], 0

    def add_state(edges: dict[int, int], suffix_link: int, length: int) -> int:
        transitions.append(edges)
        suffix_links.append(suffix_link)
        lengths.append(length)
        return len(transitions) - 1

    for byte in reference:
        state = last
        last = add_state({}, 0, lengths[last] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = suffix_links[last] = transitions[state][byte]
        if lengths[target] > lengths[state] + 1:
            clone = suffix_links[last] = suffix_links[target] = add_state(
                dict(transitions[target]), suffix_links[target], lengths[state] + 1
            )
            while state >= 0 and transitions[state][byte] == target:
                transitions[state][byte] = clone
                state = suffix_links[state]
    return transitions

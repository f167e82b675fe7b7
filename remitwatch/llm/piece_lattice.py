"""A SentencePiece vocabulary and the segmentation lattice for a batch of texts."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from remitwatch.llm.batches import (
    lengths_to_offsets,
    texts_to_buffer,
    buffer_to_texts,
    utf8_start_mask,
)

# The symbol SentencePiece uses to represent a space.
WORD_BOUNDARY_MARKER = "▁"
# Spans with no natural token boundary, such as a long line of dashes, are force-split at this interval.
MAX_SPAN_BYTES = 256
NO_EDGE = -1


class PieceVocabulary:
    """The vocabulary of a byte-fallback model: each piece's bytes and log-probability, plus a lookup trie."""

    def __init__(self, model: bytes):
        self._processor = processor = SentencePieceProcessor(model_proto=model)
        ids = range(len(processor))
        self.byte_ids = np.array(
            [processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        if not all(map(processor.is_byte, self.byte_ids.tolist())):
            raise ValueError("The SentencePiece model must have byte fallback")
        special_checks = (
            processor.is_byte,
            processor.is_control,
            processor.is_unknown,
            processor.is_unused,
        )
        self.pieces = {
            processor.id_to_piece(i).replace(WORD_BOUNDARY_MARKER, " ").encode(): i
            for i in ids
            if not any(f(i) for f in special_checks)
        }

        surfaces = {i: piece for piece, i in self.pieces.items()}
        surfaces |= {i: bytes([byte]) for byte, i in enumerate(self.byte_ids.tolist())}
        self._surfaces = pa.array(
            [surfaces.get(i) or processor.decode([i]).encode() for i in ids],
            pa.large_binary(),
        )
        self.log_probs = _log_probabilities(
            np.array([processor.get_score(i) for i in ids]), list(self.pieces.values())
        )

        # Byte pairs that are adjacent in some piece. Any other pair is a token boundary in every segmentation.
        self.bridged = np.zeros((256, 256), bool)
        for pair in {pair for piece in self.pieces for pair in zip(piece, piece[1:])}:
            self.bridged[pair] = True
        self._children, self._piece_at = _build_nibble_trie(self.pieces)

    def normalize(self, text: str) -> bytes:
        """Apply the model's normalization and return the UTF-8 bytes, with plain spaces for word boundary markers.

        A literal marker in the input is preserved if normalization changes nothing else.
        """
        normalized = self._processor.normalize(text)
        if WORD_BOUNDARY_MARKER in text and normalized == f" {text}".replace(
            " ", WORD_BOUNDARY_MARKER
        ):
            return f" {text}".encode()
        return normalized.replace(WORD_BOUNDARY_MARKER, " ").encode()

    def decode(self, ids: pa.ListArray) -> list[str]:
        """Decode each list of ids. Control, null and out-of-range ids are skipped; invalid UTF-8 becomes U+FFFD."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        data, offsets = texts_to_buffer(
            self._surfaces.take(
                pa.array(
                    flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._surfaces))
                )
            )
        )
        raw_texts = buffer_to_texts(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )
        dummy_prefix = self.normalize("a")[:-1]
        return [
            text.removeprefix(dummy_prefix).decode(errors="replace")
            for text in raw_texts.to_pylist()
        ]

    def find_pieces(
        self, data: np.ndarray, starts: np.ndarray, max_lengths: np.ndarray
    ) -> list[tuple[np.ndarray, ...]]:
        """Return, for each piece length from 1, the indices into ``starts`` where a piece matches, and the piece ids.

        Matches are limited to ``max_lengths`` bytes. A start with no match falls back to its single-byte piece.
        """
        matches = []
        active = np.arange(len(starts))
        nodes = np.ones(len(starts), np.int32)
        is_unmatched = np.ones(len(starts), bool)
        while len(active) or not matches:
            byte = data[starts[active] + len(matches)]
            nodes = self._children.take(
                16 * self._children.take(16 * nodes + (byte >> 4)) + (byte & 15)
            )
            ids = self._piece_at.take(nodes)
            matched = np.flatnonzero(ids >= 0)
            matches.append((active[matched], ids[matched]))
            is_unmatched[active[matched]] = False
            still_active = np.flatnonzero(
                (nodes > 0) & (max_lengths[active] > len(matches))
            )
            active = active[still_active]
            nodes = nodes[still_active]
        unmatched = np.flatnonzero(is_unmatched)
        matches[0] = np.append(matches[0][0], unmatched), np.append(
            matches[0][1], self.byte_ids[data[starts[unmatched]]]
        )
        return matches


def _log_probabilities(scores: np.ndarray, regular_ids: list[int]) -> np.ndarray:
    """Return piece log-probabilities. Unigram scores are used as is; BPE's integer ranks are mapped by Zipf's law."""
    if np.array_equal(scores, scores.round()):
        weights = 1 / np.arange(1, len(regular_ids) + 1)
        scores[regular_ids] = np.log(weights / weights.sum())
    log_probs = np.full(len(scores), scores[regular_ids].min())
    log_probs[regular_ids] = scores[regular_ids]
    return log_probs


def _build_nibble_trie(pieces: dict[bytes, int]) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's 16 children and the id of the piece ending there. Node 0 is the dead state and 1 the root."""
    transitions: dict[int, int] = {}
    terminals = {}
    for piece, piece_id in pieces.items():
        node = 1
        for byte in piece:
            for nibble in divmod(byte, 16):
                node = transitions.setdefault(16 * node + nibble, len(transitions) + 2)
        terminals[node] = piece_id
    children = np.zeros(16 * (len(transitions) + 2), np.int32)
    piece_at = np.full(len(transitions) + 2, -1, np.int32)
    children[list(transitions)], piece_at[list(terminals)] = list(
        transitions.values()
    ), list(terminals.values())
    return children, piece_at


class Lattice:
    """All segmentations of a batch of texts, weighted by the product of their piece probabilities raised to ``alpha``.

    Texts are split into spans that no piece can cross (mostly words), and identical spans share their nodes. A node is
    a byte position in a span and an edge is a piece that starts there. Each edge probability is marginalized over all
    continuations, so following those probabilities draws an exact sample of a full segmentation.
    """

    def __init__(self, vocabulary: PieceVocabulary, texts: list[bytes], alpha: float):
        data, self.text_borders = texts_to_buffer(pa.array(texts, pa.large_binary()))
        self._cuts = _span_offsets(data, self.text_borders, vocabulary.bridged)
        spans = buffer_to_texts(data, self._cuts).dictionary_encode()
        span_data, offsets = texts_to_buffer(spans.dictionary)

        # Number nodes by the bytes remaining in their span, so that each level is contiguous. The end node is last.
        remaining = (
            np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(span_data))
        ).astype(np.int16)
        positions = np.argsort(remaining, kind="stable")
        self.end = len(positions)
        node_at = np.zeros(self.end + 1, np.int32)
        node_at[positions] = np.arange(self.end)
        self._entries = node_at[offsets[:-1]][spans.indices.to_numpy()]
        remaining = remaining[positions]

        matches = vocabulary.find_pieces(span_data, positions, remaining)
        self._first_edge = lengths_to_offsets(
            np.bincount(
                np.concatenate([nodes for nodes, _ in matches]), minlength=self.end
            )
        )
        self.source, self.target, self.piece, self.length = np.empty(
            (4, self._first_edge[-1]), np.int32
        )
        next_edge = self._first_edge.copy()
        for length, (nodes, ids) in reversed(list(enumerate(matches, 1))):
            edges = next_edge[nodes]
            next_edge[nodes] = edges + 1
            self.source[edges], self.piece[edges], self.length[edges] = (
                nodes,
                ids,
                length,
            )
            self.target[edges] = np.where(
                remaining[nodes] > length, node_at[positions[nodes] + length], self.end
            )

        self.log_prob = self._normalized(
            alpha * vocabulary.log_probs[self.piece],
            lengths_to_offsets(np.bincount(remaining)[1:]),
        )
        self._prob = np.exp(self.log_prob)

    def _normalized(
        self, log_weights: np.ndarray, level_offsets: np.ndarray
    ) -> np.ndarray:
        """Normalize edge weights with a backward pass that sums the weight of all paths from each node to the end."""
        log_beta = np.zeros(self.end + 1)
        for start, stop in zip(level_offsets, level_offsets[1:]):
            edges = slice(self._first_edge[start], self._first_edge[stop])
            log_weights[edges] += log_beta[self.target[edges]]
            log_beta[start:stop] = np.logaddexp.reduceat(
                log_weights[edges], self._first_edge[start:stop] - edges.start
            )
        return log_weights - log_beta[self.source]

    def edges_from(self, node: int) -> range:
        return range(self._first_edge[node], self._first_edge[node + 1])

    def walk(self, uniforms: np.ndarray) -> np.ndarray:
        """Sample a path through all spans at once from one uniform per byte. Return the edge starting at each byte."""
        path_edges = np.full(len(uniforms), NO_EDGE, np.int32)
        positions, nodes = self._cuts[:-1], self._entries
        while len(nodes):
            edges = self._first_edge[nodes]
            last_edges = self._first_edge[nodes + 1] - 1
            residual = uniforms[positions] - self._prob[edges]
            pending = np.flatnonzero((residual >= 0) & (edges < last_edges))
            while len(pending):
                edges[pending] = next_edges = edges[pending] + 1
                residual[pending] = next_residual = (
                    residual[pending] - self._prob[next_edges]
                )
                pending = pending[
                    (next_residual >= 0) & (next_edges < last_edges[pending])
                ]
            path_edges[positions] = edges
            nodes = self.target[edges]
            active = np.flatnonzero(nodes != self.end)
            positions = positions[active] + self.length[edges[active]]
            nodes = nodes[active]
        return path_edges


def _span_offsets(
    data: np.ndarray, text_offsets: np.ndarray, joinable_pairs: np.ndarray
) -> np.ndarray:
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ~joinable_pairs.take(
        256 * data[:-1].astype(np.uint16) + data[1:]
    ) & utf8_start_mask(data[1:])
    is_boundary[text_offsets] = True
    offsets = np.flatnonzero(is_boundary)
    for long_span in np.flatnonzero(np.diff(offsets) > MAX_SPAN_BYTES):
        forced_splits = np.arange(
            offsets[long_span], offsets[long_span + 1], MAX_SPAN_BYTES
        )
        while (is_continuation := ~utf8_start_mask(data[forced_splits])).any():
            forced_splits -= is_continuation
        is_boundary[forced_splits] = True
    return np.flatnonzero(is_boundary)

"""Split texts into pre-tokens, the spans that a tokenizer encodes independently, and count the tokens in each."""

from __future__ import annotations

import json
import re
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from remitwatch.llm.batches import (
    lengths_to_offsets,
    texts_to_buffer,
    buffer_to_texts,
    utf8_start_mask,
)

UNSEEN, LETTER, DIGIT, OTHER, WHITE = range(5)
# Suffixes that the byte-level regex splits off together with the preceding apostrophe.
CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def open_splitter(vocabulary: bytes) -> WholeTextPretokenizer | ByteLevelPretokenizer:
    """Return the most granular exact pre-tokenizer for a serialized ``tokenizers`` JSON file or SentencePiece model."""
    if not vocabulary.startswith(b"{"):
        return WholeTextPretokenizer(
            SentencePieceProcessor(model_proto=vocabulary).encode
        )
    tokenizer = Tokenizer.from_buffer(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if ByteLevelPretokenizer.suits(json.loads(vocabulary)):
        return ByteLevelPretokenizer(tokenizer)
    return WholeTextPretokenizer(
        lambda text: tokenizer.encode(text, add_special_tokens=False)
    )


class WholeTextPretokenizer:
    """Fallback for tokenizers with unsupported split rules: treats each text as a single pre-token."""

    def __init__(self, encode):
        self._encode = encode

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        return (
            texts.fill_null("").cast(pa.large_binary()),
            np.arange(len(texts) + 1),
            np.zeros(len(texts), np.int64),
        )

    def measure(self, pretokens: pa.Array) -> list[int]:
        return [len(self._encode(text.decode())) for text in pretokens.to_pylist()]


class ByteLevelPretokenizer:
    """Standard byte-level split: contractions, runs of one character class with an optional leading space, whitespace."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._kinds = np.full(sys.maxunicode + 1, UNSEEN, np.uint8)
        self._kinds_of(np.arange(256))
        added_tokens = sorted(
            (token.content for token in tokenizer.get_added_tokens_decoder().values()),
            key=len,
        )
        self._added_pattern = "|".join(map(re.escape, reversed(added_tokens)))
        # Byte-level vocabularies map bytes that are not visible Latin-1 characters to code points from U+0100 up.
        remapped_bytes = [
            byte
            for byte in range(256)
            if byte == ord(" ") or not chr(byte).isprintable()
        ]
        self._spelling = np.arange(256, dtype="<u2")
        self._spelling[remapped_bytes] = 256 + np.arange(len(remapped_bytes))

    @staticmethod
    def suits(config: dict) -> bool:
        pre_tokenizer = config["pre_tokenizer"] or {}
        added_tokens = config["added_tokens"]
        return (
            config["normalizer"] is None
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
            and not any(
                token[flag]
                for token in added_tokens
                for flag in ("single_word", "lstrip", "rstrip")
            )
        )

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
        """Return all pre-tokens, the index of each text's first pre-token, and each text's special token count."""
        segments = texts.fill_null("")
        segment_counts = np.ones(len(texts), np.int64)
        if self._added_pattern:
            segment_lists = pc.split_pattern_regex(segments, self._added_pattern)
            segments = segment_lists.flatten()
            segment_counts = segment_lists.value_lengths().to_numpy()
        data, offsets = texts_to_buffer(segments)
        splits = self._cuts(data, offsets)
        return (
            buffer_to_texts(data, splits),
            np.searchsorted(splits, offsets[lengths_to_offsets(segment_counts)]),
            segment_counts - 1,
        )

    def measure(self, pretokens: pa.Array) -> list[int]:
        """Count the tokens in each pre-token using the tokenizer's own model."""
        data, offsets = texts_to_buffer(pretokens)
        mapped_text = self._spelling[data].tobytes().decode("utf-16-le")
        tokenize = self._tokenizer.model.tokenize
        return [
            len(tokenize(mapped_text[start:stop]))
            for start, stop in zip(offsets.tolist(), offsets[1:].tolist())
        ]

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        padded = np.concatenate([data, np.zeros(3, np.uint8)])
        is_boundary = np.zeros(len(padded), bool)
        is_boundary[offsets] = True
        classes = self._byte_kinds(data)
        # Split off the last whitespace character before non-whitespace. If it is a space, it joins the next pre-token.
        ends_whitespace = (
            (classes[:-1] == WHITE)
            & (classes[1:] != WHITE)
            & ~is_boundary[1 : len(data)]
        )
        is_split = is_boundary.copy()
        is_split[1 : len(data)] |= (classes[:-1] != classes[1:]) & ~(
            ends_whitespace & (data[:-1] == ord(" "))
        )
        last_whitespace = np.flatnonzero(ends_whitespace)
        while (is_continuation := ~utf8_start_mask(data[last_whitespace])).any():
            last_whitespace -= is_continuation
        is_split[last_whitespace] = True

        apostrophes = np.flatnonzero(is_split & (padded == ord("'")))
        for suffix in CONTRACTIONS:
            matches = apostrophes
            for distance, byte in enumerate(suffix, 1):
                matches = matches[
                    (padded[matches + distance] == byte)
                    & ~is_boundary[matches + distance]
                ]
            is_split[matches + 1], is_split[matches + 1 + len(suffix)] = False, True
        return np.flatnonzero(is_split)

    def _byte_kinds(self, data: np.ndarray) -> np.ndarray:
        """Return the class of the character that each byte belongs to."""
        classes = self._kinds.take(data)
        non_ascii = np.flatnonzero(data >= 0x80)
        code_points = np.frombuffer(
            data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
        )
        classes[non_ascii] = self._kinds_of(code_points)[
            np.cumsum(utf8_start_mask(data[non_ascii])) - 1
        ]
        return classes

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        """Classify code points by probing the tokenizer, so that its Unicode version applies. Results are cached."""
        pre_tokenize = self._tokenizer.pre_tokenizer.pre_tokenize_str
        for code_point in np.unique(code_points[self._kinds[code_points] == UNSEEN]):
            probes = ((LETTER, "a"), (DIGIT, "0"), (OTHER, "!"))
            matching_classes = (
                char_class
                for char_class, probe in probes
                if len(pre_tokenize(probe + chr(code_point))) == 1
            )
            self._kinds[code_point] = next(matching_classes, WHITE)
        return self._kinds[code_points]

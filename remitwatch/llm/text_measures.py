"""Per-text counts and histograms, implemented as built-in column expressions that need no shuffle."""

from __future__ import annotations

from collections.abc import Collection
from string import ascii_lowercase

from pyspark.sql import Column
from pyspark.sql import functions as F

from remitwatch.llm.columns import WORD_PATTERN, bind_once

SYMBOLS = "#*$%&|<>"
WINDOW_WORDS = 5

# Spaces and lowercase or caseless letters make up most prose, so they are stripped first. The other classes are counted
# in the much shorter remainder: uppercase letters, digits, other whitespace, and punctuation not in SYMBOLS.
PLAIN_LETTER_PATTERN = r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]"
SPECIAL_CHARACTER_CLASSES = (
    r"[\p{Lu}\p{Lt}]",
    r"\p{N}",
    r"[\s\p{Z}]",
    rf"[\p{{P}}&&[^{SYMBOLS}]]",
)
NUM_CHARACTER_CLASSES = len(SPECIAL_CHARACTER_CLASSES) + 3


def total(numbers: Column, data_type: str = "double") -> Column:
    return F.aggregate(numbers, F.lit(0).cast(data_type), lambda acc, x: acc + x)


def count_characters(text: Column, character_class: str) -> Column:
    return F.length(text) - F.length(F.regexp_replace(text, f"{character_class}+", ""))


def extract_special_characters(text: Column) -> Column:
    # Java matches explicitly listed characters with a lookup table, several times faster than ranges and categories.
    return F.regexp_replace(
        F.regexp_replace(text, f"[ {ascii_lowercase}]+", ""),
        f"{PLAIN_LETTER_PATTERN}+",
        "",
    )


def character_class_ratios(text: Column, special_chars: Column) -> Column:
    """Return the ratios of spaces, plain letters, each special class and other characters; nulls for empty text."""
    space_count = F.octet_length(text) - F.octet_length(F.replace(text, F.lit(" ")))

    def to_ratios(counts: Column) -> Column:
        length = counts[0]
        n_spaces = counts[1]
        n_special = counts[2]
        class_counts = F.slice(counts, 4, len(SPECIAL_CHARACTER_CLASSES))
        plain = F.array(n_spaces, length - n_spaces - n_special)
        other = F.array(n_special - total(class_counts, "int"))
        return F.transform(
            F.concat(plain, class_counts, other),
            lambda count: F.try_divide(count, length),
        )

    special_counts = (
        count_characters(special_chars, pattern)
        for pattern in SPECIAL_CHARACTER_CLASSES
    )
    return bind_once(
        F.array(F.length(text), space_count, F.length(special_chars), *special_counts),
        to_ratios,
    )


def count_duplicate_lines(text: Column) -> Column:
    """Count the lines that contain a word and duplicate an earlier line."""
    lines_with_words = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    return bind_once(
        lines_with_words, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )


def window_hashes(words: Column) -> Column:
    """Return a 64-bit hash of each sliding window of ``WINDOW_WORDS`` words."""
    return F.transform(
        F.slice(words, WINDOW_WORDS, F.size(words)),
        lambda last, start: F.xxhash64(
            words[start], *(words[start + i] for i in range(1, WINDOW_WORDS - 1)), last
        ),
    )


def count_repeated_words(windows: Column) -> Column:
    """Count the words covered by a window whose hash occurs more than once."""
    in_order = F.sort_array(
        F.transform(
            windows, lambda key, i: F.struct(key.alias("key"), i.alias("start"))
        )
    )
    has_repeats = F.size(F.array_distinct(windows)) < F.size(windows)
    return F.when(
        has_repeats,
        bind_once(bind_once(in_order, _repeated_window_starts), _count_covered_words),
    ).otherwise(0)


def _repeated_window_starts(in_order: Column) -> Column:
    def has_duplicate(window: Column, i: Column) -> Column:
        return (window["key"] == F.get(in_order, i - 1)["key"]) | (
            window["key"] == F.get(in_order, i + 1)["key"]
        )

    return F.sort_array(F.filter(in_order, has_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    covered_counts = F.transform(
        starts,
        lambda start, i: F.least(F.get(starts, i + 1) - start, F.lit(WINDOW_WORDS)),
    )
    return total(covered_counts, "int")


def word_frequencies(words: Column, vocabulary: Collection[str]) -> Column:
    """Return a map from each vocabulary word found in ``words`` to its number of occurrences."""

    def run_length_encode(matches: Column) -> Column:
        run_ends = F.array_compact(
            F.transform(
                matches,
                lambda word, i: F.when(~word.eqNullSafe(F.get(matches, i + 1)), i),
            )
        )
        return bind_once(
            run_ends,
            lambda ends: F.map_from_arrays(
                F.transform(ends, lambda i: matches[i]), _position_deltas(ends)
            ),
        )

    return bind_once(
        F.sort_array(F.filter(words, lambda word: word.isin(sorted(vocabulary)))),
        run_length_encode,
    )


def _position_deltas(positions: Column) -> Column:
    return F.transform(
        positions,
        lambda position, i: position - F.coalesce(F.get(positions, i - 1), F.lit(-1)),
    )


def jensen_shannon_distance(first: Column, second: Column) -> Column:
    """Return the Jensen-Shannon distance, from 0 to 1, between two probability arrays that each sum to 1."""

    def divergence_term(p: Column, q: Column) -> Column:
        return sum(
            F.when(prob > 0, prob * F.log2(2 * prob / (p + q))).otherwise(0.0)
            for prob in (p, q)
        )

    return F.sqrt(
        F.greatest(total(F.zip_with(first, second, divergence_term)) / 2, F.lit(0.0))
    )

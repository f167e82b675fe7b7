"""Small test corpora. All texts and both languages are synthetic."""

import random
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from remitwatch.session import create_local_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "north": "ka ri to ne su mi ya ko hu te wa shi no ra".split(),
    "south": "bel dor fen gal lum vé zor pla quen ox iv ul ebb aç".split(),
}
COMMON_WORDS = {
    "north": "wa no ni to ga de".split(),
    "south": "el du lo é ab ur".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r",
    "one",
    "Two WORDS",
    "1234 -- 5678!",
    "É é\N{NO-BREAK SPACE}x\N{IDEOGRAPHIC SPACE}\x1c\x85 😀 \0 漢字 e\N{COMBINING ACUTE ACCENT}",
    "it's  they'll 'd\r\n\r\n<|endoftext|> <s> ▁x  ",
    "x" * 70_000,
]

# Names that collide with the operators' intermediate and output columns, plus some that need quoting.
COLLIDING_COLUMN_NAMES = [
    *"row key lot vote result verdict keep identity number position contents run fingerprint bucket words".split(),
    *"weight size payload digest page vector id call depth message _salt _partition _position".split(),
    "a.b",
    "with `ticks`",
]


def generate_text(language: str, num_words: int, seed: int) -> str:
    rng = random.Random(f"{language}/{seed}")

    def random_word() -> str:
        if rng.random() < 0.4:
            return rng.choice(COMMON_WORDS[language])
        return "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))

    sentences = (
        " ".join(random_word() for _ in range(min(12, num_words - start)))
        for start in range(0, num_words, 12)
    )
    return "".join(
        f"{sentence.capitalize()}.{rng.choice('  \n')}" for sentence in sentences
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, rows):
    """Create a DataFrame from (doc_id, text, lang, source) tuples. Omitted trailing ``lang`` and ``source`` are null."""
    return create_local_df(
        spark, [(*row, None, None)[:4] for row in rows], DOCUMENT_SCHEMA
    )


def with_clashing_columns(rows):
    return rows.select(
        "*", *(F.lit(f"own {name}").alias(name) for name in COLLIDING_COLUMN_NAMES)
    )


def assert_colliding_columns_preserved(rows: list[dict]) -> None:
    assert rows and all(
        row[name] == f"own {name}" for row in rows for name in COLLIDING_COLUMN_NAMES
    )


def read_parquet_rows(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()

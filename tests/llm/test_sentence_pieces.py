"""Test segmentation sampling against exhaustive enumeration, and round trips through the SentencePiece decoder."""

import math
from collections import Counter, defaultdict
from itertools import permutations

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from remitwatch.llm import queries
from remitwatch.llm.batches import read_tokenizer_file
from remitwatch.llm.gumbel_search import sample_without_replacement
from remitwatch.llm.piece_lattice import Lattice, PieceVocabulary
from remitwatch.llm.queries import PIECE_MODEL_FILE
from remitwatch.llm.sentence_pieces import SAMPLES, decode_pieces, encode_pieces
from remitwatch.session import create_local_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    read_parquet_rows,
    with_clashing_columns,
)
from tests.support import collect_records, collect_sorted_tuples

FLAT_ALPHA = 0.08
NUM_SAMPLES = 6000


@pytest.fixture(scope="module")
def vocabulary():
    return PieceVocabulary(read_tokenizer_file(PIECE_MODEL_FILE))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_proto=read_tokenizer_file(PIECE_MODEL_FILE))


def enumerate_segmentations(vocabulary, text) -> dict[tuple, float]:
    def segment(suffix):
        if not suffix:
            yield ()
        for size in range(1, len(suffix) + 1):
            if suffix[:size] in vocabulary.pieces:
                yield from (
                    (vocabulary.pieces[suffix[:size]], *tail)
                    for tail in segment(suffix[size:])
                )

    paths = segment(vocabulary.normalize(text))
    weights = {
        path: math.exp(FLAT_ALPHA * vocabulary.log_probs[list(path)].sum())
        for path in paths
    }
    return {path: weight / sum(weights.values()) for path, weight in weights.items()}


def draw(vocabulary, texts, num_samples):
    lattice = Lattice(
        vocabulary, [vocabulary.normalize(text) for text in texts], FLAT_ALPHA
    )
    return sample_without_replacement(lattice, range(len(texts)), num_samples)


def test_oversampling_returns_each_segmentation_once(vocabulary):
    expected = enumerate_segmentations(vocabulary, "the  cat")
    (samples,) = draw(vocabulary, ["the  cat"], len(expected) + 5)
    assert len(samples) == len(expected) > 50
    assert {
        tuple(sample.ids): math.exp(sample.log_prob) for sample in samples
    } == pytest.approx(expected)
    assert {sample.inclusion_score for sample in samples} == {0}


def test_samples_match_without_replacement_distribution(vocabulary):
    probs = enumerate_segmentations(vocabulary, "a to")
    observed = Counter(
        tuple(tuple(sample.ids) for sample in samples)
        for samples in draw(vocabulary, ["a to"] * NUM_SAMPLES, 3)
    )
    expected = {
        (a, b, c): NUM_SAMPLES
        * probs[a]
        * probs[b]
        / (1 - probs[a])
        * probs[c]
        / (1 - probs[a] - probs[b])
        for a, b, c in permutations(probs, 3)
    }
    assert observed.keys() <= expected.keys()
    chi_squared = sum(
        (observed[order] - count) ** 2 / count for order, count in expected.items()
    )
    assert chi_squared < len(expected) + 4 * math.sqrt(2 * len(expected))


def test_inclusion_scores_give_unbiased_weights(vocabulary):
    estimates = defaultdict(float)
    for samples in draw(vocabulary, ["a to"] * NUM_SAMPLES, 3):
        for sample in samples:
            estimates[tuple(sample.ids)] += (
                math.exp(sample.log_prob - sample.inclusion_score) / NUM_SAMPLES
            )
    assert estimates == pytest.approx(
        enumerate_segmentations(vocabulary, "a to"), abs=0.012
    )


@settings(max_examples=200, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text(" ▁\n=é<s>"), min_size=1, max_size=4))
def test_arbitrary_text_round_trips(vocabulary, library, texts):
    for text, samples in zip(texts, draw(vocabulary, texts, 3), strict=True):
        ids = [sample.ids.tolist() for sample in samples]
        assert len(set(map(tuple, ids))) == len(ids)
        assert {
            *vocabulary.decode(pa.array(ids, pa.list_(pa.int32()))),
            *map(library.decode, ids),
        } == {text}


def test_query_encodes_every_document_losslessly(spark, small_dir, library):
    texts = {
        row["doc_id"]: row["text"] for row in read_parquet_rows(small_dir, "documents")
    }
    rows = collect_records(queries.sampled_segmentations(spark, small_dir))
    assert (
        len({(row["doc_id"], tuple(row["ids"])) for row in rows})
        == len(rows)
        == SAMPLES * len(texts)
    )
    for row in rows:
        assert row["round_trip"] and library.decode(row["ids"]) == texts[row["doc_id"]]
        assert (
            -math.inf < row["log_prob"] < 0 and -math.inf < row["inclusion_score"] <= 0
        )


def test_edge_cases_round_trip_and_sampling_is_seeded_by_key(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "=" * 5000 + "é" * 5000,
        generate_text("south", 200_000, 1),
        *[generate_text("north", 100, 1)] * 2,
    ]
    df = with_clashing_columns(
        documents(spark, [*enumerate(texts), (None, "no id"), (None, "no id")])
    )
    encoded = encode_pieces(df, PIECE_MODEL_FILE).toArrow()
    assert collect_sorted_tuples(
        encode_pieces(df.repartition(3), PIECE_MODEL_FILE)
    ) == collect_sorted_tuples(encoded)

    ids_by_doc = defaultdict(list)
    for row in collect_records(
        decode_pieces(spark.createDataFrame(encoded), PIECE_MODEL_FILE)
    ):
        assert row["round_trip"] and row["text"] == (
            "no id" if row["doc_id"] is None else texts[row["doc_id"]] or ""
        )
        ids_by_doc[row["doc_id"]].append(row["ids"])
    assert ids_by_doc[0] == ids_by_doc[1] == [[]]
    assert ids_by_doc[None][:SAMPLES] == ids_by_doc[None][SAMPLES:]
    assert ids_by_doc[len(texts) - 1] != ids_by_doc[len(texts) - 2]


def test_decode_handles_sentencepiece_ids_and_invalid_ids(spark, library):
    id_lists = [
        library.encode(" Hello,\n wörld 𒀀", add_bos=True, add_eos=True),
        None,
        [],
        [None, -1, 10**6],
        [258],
    ]
    decoded_df = decode_pieces(
        create_local_df(spark, [(ids,) for ids in id_lists], "ids array<int>"),
        PIECE_MODEL_FILE,
    )
    assert [row["text"] for row in collect_records(decoded_df)] == [
        " Hello,\n wörld 𒀀",
        "",
        "",
        "",
        "�",
    ]


def test_empty_input_returns_empty_output(spark):
    assert decode_pieces(
        encode_pieces(documents(spark, []), PIECE_MODEL_FILE), PIECE_MODEL_FILE
    ).isEmpty()

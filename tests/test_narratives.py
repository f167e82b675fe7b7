"""Tests that brief, prompt and chat facts match the reference SQL and appear in the text. All chats are synthetic."""

from functools import cache

import pytest

from remitwatch.models.text import TextModel
from remitwatch.queries import grades_sql, narratives, narratives_sql
from tests.ledgers import make_chat, make_payment, make_vendor, write_tables
from tests.support import (
    assert_in_order,
    assert_same_rows,
    collect_by_key,
    collect_records,
    run_sql,
    collect_sorted_tuples,
)


@pytest.fixture(params=["medium_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def ranked(data_dir):
    return collect_by_key(
        run_sql(data_dir, f"{grades_sql.RANK_VENDORS} ORDER BY risk_rank"), "vendor_id"
    )


@cache
def result_of(query, spark, data_dir):
    return query(spark, data_dir).toArrow()


def get_title_parts(vendor):
    return vendor["vendor_name"].replace("\n", " "), vendor["category"] or ""


def test_vendor_briefs(spark, data_dir, ranked):
    briefs = result_of(narratives.vendor_briefs, spark, data_dir)
    assert_same_rows(
        briefs.drop_columns("brief"),
        run_sql(data_dir, narratives_sql.VENDOR_BRIEF_FACTS),
    )
    for row in collect_records(briefs):
        vendor = ranked[row["vendor_id"]]
        brief = row["brief"]
        assert "\n" not in brief
        metrics = (vendor["risk_points"], row["dispute_text"], vendor["payment_count"])
        assert_in_order(brief, *get_title_parts(vendor), *metrics)
        if row["risk_label"] != "low":
            assert_in_order(
                brief,
                row["late_text"],
                f"flagged {row['flag_count']}",
                row["drivers_text"],
            )


def test_vendor_deep_dives(spark, data_dir, ranked):
    deep_dives = result_of(narratives.vendor_deep_dives, spark, data_dir)
    assert_same_rows(
        deep_dives.drop_columns("deep_dive"),
        run_sql(data_dir, narratives_sql.VENDOR_DEEP_DIVE_FACTS),
    )
    for row in collect_records(deep_dives):
        metrics = (
            row[name]
            for name in (
                "payment_count",
                "avg_days_late",
                "dispute_rate",
                "days_since_last_payment",
            )
        )
        drivers = (f"{signal}=" for signal in row["drivers"])
        vendor = ranked[row["vendor_id"]]
        label = row["risk_label"] or "ungraded"
        title_parts = vendor["vendor_name"], vendor["category"] or ""
        assert_in_order(
            row["deep_dive"], *title_parts, label, *metrics, *drivers, *row["flag_mix"]
        )
        parsed_fields = dict(
            line.split(": ") for line in row["deep_dive"].splitlines()[-4:]
        )
        assert float(parsed_fields["Orders per payment"]) == pytest.approx(
            row["po_to_payment_ratio"], abs=1e-4
        )
        assert float(parsed_fields["Deviation of amounts"]) == pytest.approx(
            row["stddev_payment_amount"], abs=1e-2
        )


def test_digest_prompt(spark, data_dir, ranked):
    digest = narratives.digest_prompt(spark, data_dir).toArrow()
    assert_same_rows(
        digest.drop_columns("prompt"), run_sql(data_dir, narratives_sql.DIGEST_FACTS)
    )
    drivers = collect_by_key(
        run_sql(data_dir, grades_sql.VENDOR_RULE_DRIVERS), "vendor_id", "driver_rank"
    )
    for row in collect_records(digest):
        expected_parts = [
            row["vendor_total"],
            *row["label_counts"],
            row["flag_total"],
            *row["type_counts"],
        ]
        for vendor in map(ranked.get, row["top_vendor_ids"]):
            signals = (
                drivers[vendor["vendor_id"], rank]["signal"] for rank in (1, 2, 3)
            )
            formatted_metrics = (
                f"{vendor['avg_days_late']:.1f}",
                f"{vendor['dispute_rate']:.1%}",
            )
            expected_parts += [
                *get_title_parts(vendor),
                vendor["risk_points"],
                *formatted_metrics,
                vendor["payment_count"],
                *signals,
            ]
        assert_in_order(row["prompt"], *expected_parts)


def test_question_contexts(spark, data_dir, ranked):
    contexts = narratives.question_contexts(spark, data_dir).toArrow()
    assert_same_rows(
        contexts.drop_columns("context"),
        run_sql(data_dir, narratives_sql.QUESTION_FACTS),
    )

    briefs = collect_by_key(
        result_of(narratives.vendor_briefs, spark, data_dir), "vendor_id"
    )
    deep_dives = collect_by_key(
        result_of(narratives.vendor_deep_dives, spark, data_dir), "vendor_id"
    )
    high_risk_briefs = [
        briefs[vendor_id]["brief"]
        for vendor_id, vendor in ranked.items()
        if vendor["risk_label"] == "high"
    ]
    lower_risk_sql = f"FROM ({grades_sql.VENDOR_SHORTLISTS}) WHERE risk_label <> 'high' ORDER BY risk_label DESC, position"
    expected_briefs = high_risk_briefs[:50] + [
        briefs[vendor_id]["brief"]
        for vendor_id in collect_by_key(run_sql(data_dir, lower_risk_sql), "vendor_id")
    ]
    for row in collect_records(contexts):
        deep_dive_parts = (
            [deep_dives[row["vendor_id"]]["deep_dive"]] if row["vendor_id"] else []
        )
        assert_in_order(
            row["context"],
            row["vendor_total"],
            row["high_total"],
            row["flag_total"],
            *expected_briefs,
            *deep_dive_parts,
        )
        assert ("Fact sheet" in row["context"]) == bool(deep_dive_parts)
        assert not any(brief in row["context"] for brief in high_risk_briefs[50:])
        assert (
            f"High risk, worst first (first {len(high_risk_briefs[:50])} of {len(high_risk_briefs)}):"
            in row["context"]
        )


def test_model_is_called_once_per_prompt_across_repeated_actions(spark, tmp_path):
    call_count = spark.sparkContext.accumulator(0)

    def generate_uppercase(prompt):
        call_count.add(1)
        return f"\N{EM SPACE}{prompt.upper()}\n"

    turns = make_chat(
        1,
        ("user", "a b"),
        ("assistant", "no"),
        ("user", "a b"),
        ("user", None),
        ("user", ""),
    )
    data_dir = write_tables(tmp_path, chat_turns=turns)
    replies_df = narratives.batch_generate_text(
        spark, data_dir, model=TextModel("test", "shout-1", generate_uppercase)
    )

    model_metadata = ("shout-1", "test")
    expected = [
        (1, 0, "A B", *model_metadata),
        (1, 2, "A B", *model_metadata),
        (1, 3, None, None, None),
        (1, 4, "", *model_metadata),
    ]
    assert (
        collect_sorted_tuples(replies_df)
        == collect_sorted_tuples(replies_df)
        == expected
    )
    assert call_count.value == 3


def test_line_breaks_in_vendor_name_become_spaces_only_in_brief(spark, tmp_path):
    name = "A\r\nB\vC\x85D\N{LINE SEPARATOR}E\tF"
    data_dir = write_tables(
        tmp_path,
        vendor_master=[make_vendor("V1", name, "G\fH")],
        payments=[make_payment("Y1", "V1")],
    )
    assert (
        narratives.vendor_briefs(spark, data_dir)
        .first()
        .brief.startswith("A B C D E\tF [G H]: ")
    )
    assert (
        f"{name} [G\fH]"
        in narratives.vendor_deep_dives(spark, data_dir).first().deep_dive
    )

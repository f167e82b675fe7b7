"""Test the command-line interface."""

import pyarrow.parquet as pq
import pytest

from remitwatch import cli
from tests.ledgers import make_payment, write_tables


def test_list_prints_every_query_with_its_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys()
        == cli.discover_queries().keys()
        > {"daily_risk_run", "stream_daily_totals"}
    )


@pytest.mark.usefixtures("spark")
def test_query_uses_given_run_time_and_saves_result(tmp_path):
    data_dir = write_tables(tmp_path, payments=[make_payment("Y1", "V1", "2030-01-01")])
    path_args = ["--input", data_dir, "--save", f"{tmp_path}/out"]
    cli.main(["query", "vendor_rule_grades", *path_args, "--run-time", "2030-01-08"])
    assert pq.read_table(f"{tmp_path}/out")["days_since_last_payment"].to_pylist() == [
        7
    ]


@pytest.mark.usefixtures("spark")
def test_training_promotes_both_models(small_dir, tmp_path, capsys):
    cli.main(
        [
            "train",
            "--input",
            small_dir,
            "--models",
            str(tmp_path),
            "--run-time",
            "2024-06-30",
            "--no-evaluate",
        ]
    )
    assert capsys.readouterr().out.count("version 1 is in production") == 2

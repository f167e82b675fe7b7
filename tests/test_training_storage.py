"""Tests for the intermediate data written while training the anomaly detector."""

from pyspark.sql import DataFrameWriter

from remitwatch.queries import streams
from remitwatch.schemas import PAYMENT_FEATURES
from tests.ledgers import message, make_payment, write_tables


def test_stream_training_writes_features_once_then_only_raw_scores(
    spark, tmp_path, monkeypatch
):
    written_columns = []
    original_init = DataFrameWriter.__init__

    def record_columns(writer, df):
        written_columns.append(df.columns)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", record_columns)
    payment_rows = [
        make_payment(f"Y{number}", "V1", amount=number) for number in range(20)
    ]
    data_dir = write_tables(
        tmp_path,
        payments=payment_rows,
        payment_feed=[message(1, make_payment("new", "V1"))],
    )
    assert streams.stream_anomaly_scoring(spark, data_dir).count() == 1
    assert written_columns[:2] == [["payment_id", *PAYMENT_FEATURES], ["raw_score"]]

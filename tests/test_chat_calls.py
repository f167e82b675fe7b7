"""Test the data exchanged between Spark and a chat model. All chats and replies are synthetic."""

import json

import pyarrow as pa

from remitwatch.models.text import TextModel, continue_chats
from remitwatch.operators import chat as chats
from remitwatch.queries import narratives
from remitwatch.sources.tables import read_table
from tests.ledgers import (
    AS_OF,
    make_chat,
    create_df,
    make_payment,
    make_vendor,
    write_tables,
)
from tests.support import collect_by_key, collect_records


def test_model_receives_snapshot_without_duplicating_it_in_chat_rows(
    spark, tmp_path, monkeypatch
):
    acme = {**make_vendor("V1"), "vendor_name": "Acme"}
    chat_rows = [
        *make_chat(1, ("user", "How is Acme?")),
        *make_chat(2, ("user", "Any news?")),
    ]
    data_dir = write_tables(
        tmp_path,
        vendor_master=[acme],
        payments=[make_payment("Y1", "V1")],
        chat_turns=chat_rows,
    )
    portfolio = narratives._build_detailed_portfolio(spark, data_dir, AS_OF).stored()
    turns_df = read_table(spark, data_dir, "chat_turns")
    captured_dfs = []
    monkeypatch.setattr(
        chats,
        "continue_chats",
        lambda df, model: captured_dfs.append(df) or continue_chats(df, model),
    )

    answers = collect_by_key(
        chats.answer_questions(
            turns_df, portfolio, TextModel("test", "dump-1", json.dumps)
        ),
        "chat_id",
    )
    contexts = collect_by_key(
        chats.build_question_contexts(turns_df, portfolio), "chat_id"
    )
    assert {chat_id: row["vendor_id"] for chat_id, row in answers.items()} == {
        1: "V1",
        2: None,
    }
    for chat_id, row in answers.items():
        expected = [
            chats.INSTRUCTIONS,
            contexts[chat_id]["context"],
            chats.ACKNOWLEDGEMENT,
            row["question"],
        ]
        assert [message["content"] for message in json.loads(row["answer"])] == expected
        assert "Vendors: 1 in all" in row["answer"]
    assert not any(
        "Vendors: 1 in all" in (row["content"] or "")
        for row in collect_records(captured_dfs[0])
    )


def test_replies_are_batched(spark, monkeypatch):
    turns_df = create_df(spark, "chat_turns")
    captured_funcs = []
    map_in_arrow = type(turns_df).mapInArrow
    monkeypatch.setattr(
        type(turns_df),
        "mapInArrow",
        lambda *args: captured_funcs.append(args[1]) or map_in_arrow(*args),
    )
    continue_chats(
        turns_df, TextModel("test", "last-1", lambda messages: messages[-1]["content"])
    )

    input_batch = pa.RecordBatch.from_pylist(
        [
            row
            for chat_id in range(1000)
            for row in make_chat(chat_id, ("user", str(chat_id)))
        ]
    )
    batches = list(captured_funcs[0](iter([input_batch])))
    assert collect_records(pa.Table.from_batches(batches)) == [
        {"chat_id": n, "reply": str(n)} for n in range(1000)
    ]
    assert len(batches) == 4

"""Batch text generation with a caller-supplied model. The library itself does not call any external service."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from remitwatch.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Unicode's White_Space characters. A bare ``str.strip`` would also remove four control characters.
WHITE_SPACE = "\t\n\v\f\r " + "".join(
    map(
        chr,
        [
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)
# Batch replies to amortize the fixed overhead per output batch, which far exceeds the cost of one short reply.
REPLIES_PER_BATCH = 256


@dataclass(frozen=True)
class TextModel:
    """A text generation function, with the provider and model version to record alongside its output.

    ``generate`` receives a prompt string or, for chats, a list of ``{"role": ..., "content": ...}`` messages.
    """

    provider: str
    model_version: str
    generate: Callable[[Any], str | None]

    def reply(self, prompt: Any) -> str | None:
        """Return the generated text with surrounding whitespace stripped. Null prompts are not sent to the model."""
        text = None if prompt is None else self.generate(prompt)
        return None if text is None else text.strip(WHITE_SPACE)


def echo(prompt: str) -> str:
    return prompt


def echo_as_reply(prompt: str) -> str:
    return f" Re: {prompt}\n"


def quote_context(messages: Sequence[dict]) -> str:
    """Return the fact sheet from the chat context, or the summary totals if no vendor was named."""
    overview, heading, fact_sheet = messages[1]["content"].partition(
        "\n\nFact sheet of "
    )
    return heading + fact_sheet if heading else overview.partition("\n\n")[0]


# Offline stub models for dry runs and tests.
ECHO_MODEL = TextModel("local", "echo-1", echo)
REPLYING_MODEL = TextModel("local", "echo-1", echo_as_reply)
QUOTING_MODEL = TextModel("local", "quote-1", quote_context)


def choose_text_model(
    provider: str, available_models: Sequence[TextModel]
) -> TextModel:
    for model in available_models:
        if model.provider == provider:
            return model
    raise ValueError(
        f"Unknown provider {provider!r}; there are {[model.provider for model in available_models]}"
    )


def generate_text(df: DataFrame, prompt_column: str, model: TextModel) -> DataFrame:
    """Replace the prompt column with ``reply``, ``model_version`` and ``provider``, all null for a null prompt.

    Every evaluation or task retry calls the model again, so write the result to storage before using it.
    """
    passthrough_columns = [name for name in df.columns if name != prompt_column]

    def reply_to_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            replies = pa.array(
                [model.reply(prompt.as_py()) for prompt in batch[prompt_column]],
                pa.string(),
            )
            yield batch.drop_columns(prompt_column).append_column("reply", replies)

    has_prompt = F.col(prompt_column).isNotNull()
    annotated_df = df.withColumns(
        {
            "model_version": F.when(has_prompt, model.model_version),
            "provider": F.when(has_prompt, model.provider),
        }
    )
    schema = (
        annotated_df.drop(prompt_column)
        .withColumn("reply", F.lit(None).cast("string"))
        .schema
    )
    return annotated_df.mapInArrow(reply_to_batches, schema).select(
        *passthrough_columns, "reply", "model_version", "provider"
    )


def continue_chats(messages: DataFrame, model: TextModel) -> DataFrame:
    """Generate one ``reply`` per ``chat_id`` from its message history of ``role`` and ``content`` rows.

    Each chat's rows must be contiguous and ordered. Rows are streamed, so a task buffers only the chat it is
    currently sending. As with ``generate_text``, write the result to storage before using it.
    """

    def reply_to_chats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        chat_replies = (
            (
                chat_id,
                model.reply(
                    [
                        {"role": turn["role"], "content": turn["content"]}
                        for turn in turns
                    ]
                ),
            )
            for chat_id, turns in groupby(rows, itemgetter("chat_id"))
        )
        for reply_batch in batched(chat_replies, REPLIES_PER_BATCH):
            chat_ids, texts = zip(*reply_batch, strict=True)
            yield pa.record_batch(
                {
                    "chat_id": pa.array(chat_ids, pa.int64()),
                    "reply": pa.array(texts, pa.string()),
                }
            )

    replies_df = messages.select("chat_id", "role", "content").mapInArrow(
        reply_to_chats, "chat_id bigint, reply string"
    )
    return replies_df.withColumns(
        {"model_version": F.lit(model.model_version), "provider": F.lit(model.provider)}
    )

"""Build chat training examples from multi-speaker conversations, one per participant.

Each conversation is rendered once per participant. That participant takes the assistant role, all
others become named users, and only the assistant's turns count towards the loss::

    <|im_start|>user name=ada
    Is the order out?<|im_end|>
    <|im_start|>assistant
    It left at noon.<|im_end|>
"""

from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, expr, isnull, lit, spark_partition_id

from shelfcast.llm.batches import (
    Batches,
    limit_arrow_batch_size,
    sizes_to_offsets,
    concat_ranges,
    rebatch_by_size,
)
from shelfcast.llm.tokenizing import Encoder, broadcast_tokenizer
from shelfcast.llm.words import text_or_empty
from shelfcast.operators.joins import join_lookup
from shelfcast.operators.ranking import with_row_number
from shelfcast.sources.scratch import stage

SYSTEM_SPEAKER = "system"
UNKNOWN_SPEAKER = "unknown"
TURNS_PER_PART = 1024

_SORT_COLUMNS = ("is_unnumbered", "turn", "speaker", "text")
_ROLE_EXPR = rf"""CASE t.speaker WHEN '{SYSTEM_SPEAKER}' THEN 'system' WHEN participant THEN 'assistant'
    ELSE concat('user name=', regexp_replace(t.speaker, r'[\s<>]', '_')) END"""
_SPECIAL_TOKEN_REGEX = r"<\|(im_start|im_end|endoftext)\|>"
_BODY_EXPR = f"concat(regexp_replace(t.text, r'{_SPECIAL_TOKEN_REGEX}', '<| $1 |>'), '<|im_end|>')"
_MESSAGES_EXPR = rf"""transform(turns, t -> struct(
    concat('<|im_start|>', {_ROLE_EXPR}, '\n') AS header,
    t.body AS body, t.speaker = participant AS own))"""
_SPAN_TYPE = "array<struct<start: int, end: int>>"
_MASK_SPANS_EXPR = f"""aggregate(
    transform(messages, m -> struct(length(m.header) AS header, length(m.body) AS body, m.own)),
    struct(0 AS done, cast(array() AS {_SPAN_TYPE}) AS spans),
    (so_far, m) -> struct(
        so_far.done + m.header + m.body + 1 AS done,
        if(m.own, array_append(so_far.spans, struct(
            so_far.done + m.header AS start, so_far.done + m.header + m.body AS end)),
            so_far.spans) AS spans),
    so_far -> so_far.spans)"""


def render_per_participant(
    turns: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    speaker_column: str = "role",
    text_column: str = "text",
    part_turns: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each conversation once per non-``system`` speaker, with that speaker as the assistant.

    Returns ``conv_id``, ``part``, ``participant``, ``n_turns``, the rendered ``text``, and
    ``mask_spans``: the start and end offsets, in code points, of the participant's turns including
    their end tokens. Conversations longer than ``part_turns`` turns are split into parts so that no
    task has to hold a long conversation in memory. Parts are numbered from 0, and each is rendered
    only for the speakers who appear in it.

    Turns are ordered by turn number (nulls last), then by speaker and text. Duplicate rows are kept
    as separate turns. Null text is treated as empty, a null or empty speaker becomes ``unknown``,
    and all turns with a null id form one conversation. Special tokens in text and speaker names are
    sanitized so they cannot inject a turn or end the document. Conversations with only system turns
    produce no rows, and neither does empty input.
    """
    normalized_turns = turns.select(
        concat_ws("", lit("#"), col(id_column).cast("string")).alias("thread"),
        col(id_column).alias("conv_id"),
        isnull(turn_column).alias("is_unnumbered"),
        col(turn_column).alias("turn"),
        text_or_empty(speaker_column).alias("speaker"),
        text_or_empty(text_column).alias("text"),
    ).replace("", UNKNOWN_SPEAKER, "speaker")
    sorted_expr = f"sort_array(collect_list(struct({', '.join(_SORT_COLUMNS)})))"
    turns_expr = f"transform({sorted_expr}, t -> struct(t.speaker AS speaker, {_BODY_EXPR} AS body))"
    return (
        _with_part_index(normalized_turns, part_turns)
        .groupBy("conv_id", "part")
        .agg(expr(turns_expr).alias("turns"))
        .selectExpr(
            "*",
            f"explode(array_except(turns.speaker, array('{SYSTEM_SPEAKER}'))) AS participant",
        )
        .selectExpr("conv_id", "part", "participant", f"{_MESSAGES_EXPR} AS messages")
        .selectExpr(
            "* EXCEPT (messages)",
            "size(messages) AS n_turns",
            r"concat_ws('', transform(messages, m -> concat(m.header, m.body, '\n'))) AS text",
            f"{_MASK_SPANS_EXPR} AS mask_spans",
        )
    )


def with_token_masks(
    rendered: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Add ``token_ids`` and a per-token ``loss_mask`` to the output of ``render_per_participant``.

    Masked and unmasked segments are tokenized separately, so no token crosses a mask boundary.
    """
    tokenizer = broadcast_tokenizer(rendered.sparkSession, tokenizer_path)
    input_ddl = ", ".join(f"`{name}` {dtype}" for name, dtype in rendered.dtypes)
    schema = f"{input_ddl}, token_ids array<int>, loss_mask array<boolean>"
    tokenize = partial(_tokenize_batches, tokenizer=tokenizer)
    return limit_arrow_batch_size(rendered).mapInArrow(tokenize, schema)


def _with_part_index(turns: DataFrame, part_turns: int) -> DataFrame:
    """Add each turn's ``part`` index. Only long conversations require a distributed sort."""
    turn_counts = turns.groupBy("thread").count()
    long_threads = stage(
        turn_counts.filter(col("count") > part_turns).select("thread"), "threads"
    )
    short_df = join_lookup(turns, long_threads, ["thread"], "left_anti").selectExpr(
        "*", "0L AS part"
    )
    if long_threads.isEmpty():
        return short_df
    # Break ties by source partition id so many identical turns can span several sort partitions.
    long_df = join_lookup(turns, long_threads, ["thread"], "left_semi")
    long_df = long_df.withColumn("origin", spark_partition_id())
    numbered_df = with_row_number(
        long_df, [*_SORT_COLUMNS, "origin"], "place", within=["thread"]
    )
    part_expr = f"(place - 1) DIV {part_turns:d} AS part"
    return short_df.unionByName(numbered_df.selectExpr(*turns.columns, part_expr))


def _tokenize_batches(batches: Batches, tokenizer: Broadcast) -> Batches:
    encoder = Encoder(tokenizer.value)
    for batch in rebatch_by_size(batches, "text"):
        segments, segment_counts = [], []
        for text, spans in zip(
            batch["text"].to_pylist(), batch["mask_spans"].to_pylist()
        ):
            boundaries = [
                0,
                *(offset for span in spans for offset in span.values()),
                len(text),
            ]
            segments += (text[start:end] for start, end in pairwise(boundaries))
            segment_counts.append(len(boundaries) - 1)
        ids, segment_offsets = encoder.encode(pa.array(segments, pa.string()))
        # Within each text, the odd-indexed segments are the mask spans.
        is_span = concat_ranges(np.zeros(len(batch), np.int64), segment_counts) % 2 == 1
        mask = np.repeat(is_span, np.diff(segment_offsets))
        offsets = segment_offsets[sizes_to_offsets(segment_counts)].astype(np.int32)
        batch = batch.append_column(
            "token_ids", pa.ListArray.from_arrays(offsets, ids.view("<i4"))
        )
        yield batch.append_column("loss_mask", pa.ListArray.from_arrays(offsets, mask))

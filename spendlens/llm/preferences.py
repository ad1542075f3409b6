"""Preference pair formatting for training: a shared prompt, plus chosen and rejected completions with loss masks."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from spendlens.llm.batches import (
    SLICE_BYTES,
    WorkerLocal,
    slice_by_size,
    lengths_to_offsets,
)
from spendlens.llm.frames import text_or_empty
from spendlens.llm.tokenization import TextEncoder
from spendlens.operators.scaling.joins import broadcast_if_small, join_lookup
from spendlens.session import checkpoint_df

Turn = dict[str, str]

TURNS_PER_PART = 1_024

PAIRS_SCHEMA = (
    "conv_id long, part long, prompt_turns int, prompt string, prompt_ids array<int>, "
    "chosen string, chosen_ids array<int>, chosen_mask array<boolean>, "
    "rejected string, rejected_ids array<int>, rejected_mask array<boolean>"
)


class Segment(NamedTuple):
    """A segment of a rendered conversation: either template markup or message content."""

    text: str
    is_markup: bool
    is_trained: bool


@dataclass(frozen=True)
class ChatTemplate:
    """The markup around each turn, and the roles that contribute to the training loss."""

    opening: str = "<|im_start|>{role}\n"
    closing: str = "<|im_end|>\n"
    trained_roles: frozenset[str] = frozenset({"assistant"})

    def pieces(self, turns: list[Turn]) -> list[Segment]:
        """Render turns as segments. Opening markup is always excluded from the loss."""
        segments = []
        for turn in turns:
            is_trained = turn["role"] in self.trained_roles
            segments += [
                Segment(
                    self.opening.format(role=turn["role"]),
                    is_markup=True,
                    is_trained=False,
                ),
                Segment(turn["text"], is_markup=False, is_trained=is_trained),
                Segment(self.closing, is_markup=True, is_trained=is_trained),
            ]
        return segments


def format_preferences(
    chosen: DataFrame,
    rejected: DataFrame,
    tokenizer_json: str,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Build preference pairs (``PAIRS_SCHEMA``) from two DataFrames of (``conv_id``, ``turn``, ``role``, ``text``).

    The longest common prefix of turns, compared by role and text, is rendered once as ``prompt``. The remaining turns
    form each side's completion, whose loss mask is true for the content and closing tokens of trained roles. Segments
    are tokenised separately, so no token crosses a mask boundary. Only template markup can produce special tokens;
    special-token strings in message content are encoded as plain text.

    Each pair is a single row with ``part`` 0 unless its turn numbers reach ``turns_per_part``. Longer pairs are split
    into one row per range of turn numbers, with every column continuing across parts. In that case both sides must
    number their shared turns identically. This avoids both truncation and holding an unbounded conversation in a task.

    Identical conversations have empty completions, and an unmatched conversation has an empty prompt. Null text is
    treated as empty, a null role becomes ``unknown``, and a null ``conv_id`` is a valid key. Null turn numbers sort
    first, ties are broken by role and text, and duplicate rows are dropped. Other columns are ignored, and empty
    inputs give an empty result.
    """
    turns_df = _prepare_turns(chosen, "chosen", turns_per_part).union(
        _prepare_turns(rejected, "rejected", turns_per_part)
    )
    parts_df = join_lookup(
        _group_turns_by_part(turns_df),
        broadcast_if_small(checkpoint_df(_find_early_divergences(turns_df))),
        ["conv_id"],
    )
    pairs_df = parts_df.withColumn(
        "shared", expr("IF(part > fork, 0, shared)")
    ).selectExpr(
        "conv_id",
        "part",
        "shared AS prompt_turns",
        "slice(chosen, 1, shared) AS prompt",
        *(
            f"slice({side}, shared + 1, size({side})) AS {side}"
            for side in ("chosen", "rejected")
        ),
        "bytes",
    )
    encoder = WorkerLocal(chosen.sparkSession, _SegmentEncoder, tokenizer_json)
    return pairs_df.mapInArrow(
        partial(_render_pairs, template=template, encoder=encoder), PAIRS_SCHEMA
    )


def _prepare_turns(
    conversations: DataFrame, side: str, turns_per_part: int
) -> DataFrame:
    return conversations.select(
        col("conv_id").cast("long"),
        expr(f"greatest(CAST(turn AS LONG), 0) DIV {turns_per_part}").alias("part"),
        lit(side).alias("side"),
        col("turn").cast("long"),
        coalesce(col("role").cast("string"), lit("unknown")).alias("role"),
        text_or_empty().alias("text"),
    )


def _group_turns_by_part(turns_df: DataFrame) -> DataFrame:
    """Collect each side's sorted turns per pair and part, with their common prefix length in ``shared``."""
    turn = struct("turn", "role", "text")
    side_aggs = [
        sort_array(collect_set(when(col("side") == side, turn))).alias(side)
        for side in ("chosen", "rejected")
    ]
    matches = "zip_with(chosen, rejected, (one, other) -> one.role <=> other.role AND one.text <=> other.text)"
    parts_df = turns_df.groupBy("conv_id", "part").agg(
        *side_aggs, F.sum(octet_length("text")).alias("bytes")
    )
    return parts_df.withColumn(
        "shared",
        expr(f"CAST(array_position(array_append({matches}, false), false) - 1 AS INT)"),
    )


def _find_early_divergences(turns_df: DataFrame) -> DataFrame:
    """Find multi-part pairs that diverge before their last part, with the first differing part in ``fork``."""
    multipart_ids_df = checkpoint_df(
        turns_df.filter("part > 0").selectExpr("conv_id AS long_id").distinct()
    )
    sides_differ = expr("shared < greatest(size(chosen), size(rejected))")
    return (
        _group_turns_by_part(
            turns_df.join(
                broadcast_if_small(multipart_ids_df),
                expr("conv_id <=> long_id"),
                "semi",
            )
        )
        .groupBy("conv_id")
        .agg(
            F.min(when(sides_differ, col("part"))).alias("fork"),
            F.max("part").alias("last"),
        )
        .filter("fork < last")
    )


def _render_pairs(
    batches: Iterator[pa.RecordBatch],
    template: ChatTemplate,
    encoder: WorkerLocal[_SegmentEncoder],
) -> Iterator[pa.RecordBatch]:
    for chunk in (
        batch[rows]
        for batch in batches
        for rows in slice_by_size(batch["bytes"].to_numpy(), SLICE_BYTES)
    ):
        columns = {name: chunk[name] for name in ("conv_id", "part", "prompt_turns")}
        for name in ("prompt", "chosen", "rejected"):
            segments_by_row = [
                template.pieces(turns) for turns in chunk[name].to_pylist()
            ]
            columns[name] = pa.array(
                ["".join(segment.text for segment in row) for row in segments_by_row],
                pa.string(),
            )
            columns[f"{name}_ids"], columns[f"{name}_mask"] = (
                encoder.get().ids_and_masks(segments_by_row)
            )
        yield pa.record_batch(columns).drop_columns("prompt_mask")


class _SegmentEncoder:
    """Tokenises segments, recognising special tokens in markup but not in message content."""

    def __init__(self, tokenizer_json: str) -> None:
        self._encoders = [
            TextEncoder(tokenizer_json, literal_specials=not is_markup)
            for is_markup in (False, True)
        ]

    def ids_and_masks(
        self, rows: list[list[Segment]]
    ) -> tuple[pa.ListArray, pa.ListArray]:
        segments = [segment for row in rows for segment in row]
        grouped_ids = pa.concat_arrays(
            [self._encode(segments, is_markup) for is_markup in (False, True)]
        )
        ids = grouped_ids.take(
            np.argsort(
                [segment.is_markup for segment in segments], kind="stable"
            ).argsort()
        )
        lengths = ids.value_lengths().to_numpy()
        mask = np.repeat(
            np.array([segment.is_trained for segment in segments], bool), lengths
        )
        offsets = pa.array(
            lengths_to_offsets(lengths)[
                lengths_to_offsets(np.array([len(row) for row in rows]))
            ],
            pa.int32(),
        )
        return pa.ListArray.from_arrays(
            offsets, ids.flatten()
        ), pa.ListArray.from_arrays(offsets, mask)

    def _encode(self, segments: list[Segment], is_markup: bool) -> pa.LargeListArray:
        texts = pa.array(
            [segment.text for segment in segments if segment.is_markup == is_markup],
            pa.string(),
        )
        ids, offsets = self._encoders[is_markup].encode(texts)
        return pa.LargeListArray.from_arrays(offsets, ids.astype(np.int32))

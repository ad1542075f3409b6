"""Mix sources according to target weights, where a document may belong to several sources.

Document sizes are summed by source membership pattern, and a min-cost flow decides how much each source samples from
each pattern. A pattern's documents are ordered on a ring by a seeded hash of their ids, and its sources are assigned
consecutive ranges of that ring. A document is sampled in full each time a range covers its midpoint. As a result, no
document repeats until its whole pattern has been sampled, and each allocation is accurate to within one document.

A plan stores only the range boundaries, so applying it is deterministic and requires no shuffle.

Null is treated as a distinct source. A document with a null or empty source list is never sampled. Null or negative
sizes count as 0. Rows with the same ``doc_id``, including null, share a ring position and are sampled together.
Empty input produces an empty plan, and input column names cannot collide with internal ones.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_sort,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    from_json,
    greatest,
    lit,
    regexp_count,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

from spendlens.llm.frames import text_or_empty
from spendlens.llm.quota_flow import Source, compute_capped_targets, solve_min_cost_flow
from spendlens.session import checkpoint_df, create_literal_df

Weights = Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]

# The flow solver and the broadcast plan use one row per pattern, so inputs with more patterns are rejected.
MAX_PATTERNS = 100_000

# Ring positions are 62-bit. Sizes are pre-aggregated into 4,096 buckets; only buckets with a range boundary are sorted.
_RING_BUCKET_EXPR = "shiftright(place, 50)"


@dataclass(frozen=True)
class MixPlan:
    """Sampling plan for a source mix.

    ``sized`` has the ``doc_id``, ``sources`` and ``size`` of the input documents. ``targets`` has a row per ``source``
    with its ``source_size``, ``target`` and ``routed`` amount, which is below target when overlaps limit the supply.
    """

    sized: DataFrame
    targets: DataFrame
    stretches: DataFrame
    seed: int

    def draws(self, documents: DataFrame, sources: Column) -> DataFrame:
        """Return each row as a ``document`` struct, with its total ``copies`` and per-source counts in ``draws``."""
        positioned = documents.select(
            struct("*").alias("document"),
            _source_pattern(sources),
            _ring_position(self.seed),
        )
        copies_expr = "own.laps + CAST(place <= own.through AS INT) - CAST(place <= own.after AS INT)"
        draws_expr = f"transform(stretches, own -> named_struct('source', own.source, 'copies', {copies_expr}))"
        return (
            positioned.join(broadcast(self.stretches), "pattern", "left")
            .selectExpr(
                "document",
                f"coalesce(filter({draws_expr}, draw -> draw.copies > 0), array()) AS draws",
            )
            .selectExpr(
                "document",
                "aggregate(draws, 0, (total, draw) -> total + draw.copies) AS copies",
                "draws",
            )
        )

    def mixed(self, documents: DataFrame, sources: Column) -> DataFrame:
        """Return one row per sampled copy of each document, preserving the input schema."""
        repeated = self.draws(documents, sources).select(
            "document", explode(array_repeat(lit(0), "copies"))
        )
        return repeated.select("document.*")


def word_count(column: str = "text") -> Column:
    """Count words separated by ASCII whitespace, returning 0 for null."""
    return regexp_count(text_or_empty(column), lit(r"[^\x20\x09-\x0D]+")).cast("long")


def plan_mix(
    documents: DataFrame,
    sources: Column,
    size: Column,
    weights: Weights,
    volume: float = 1.0,
    max_repeats: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of ``volume`` times the total corpus size, with at most ``max_repeats`` copies of each document.

    ``sources`` is a document's array of sources, and ``size`` is its token or word count. ``weights`` maps sources to
    weights (default 0), or is a callable that builds the mapping from the observed sources, sorted by code point with
    null last. Each target is capped at ``max_repeats`` times the source size; the excess is redistributed by weight.
    """
    spark = documents.sparkSession
    size = greatest(size.cast("long"), lit(0))
    doc_sizes = checkpoint_df(
        documents.select(
            "doc_id", sources.cast("array<string>").alias("sources"), size.alias("size")
        )
    )
    ring = doc_sizes.select(
        _source_pattern(col("sources")), _ring_position(seed), "size"
    )
    sizes = _collect_pattern_sizes(ring)
    patterns = {tuple(json.loads(pattern)): pattern for pattern in sizes}

    source_sizes: Counter[Source] = Counter()
    for members, pattern in patterns.items():
        source_sizes.update(dict.fromkeys(members, sizes[pattern]))
    source_names = sorted(source_sizes, key=lambda source: (source is None, source))
    caps = {source: max_repeats * source_sizes[source] for source in source_names}
    total = Fraction(str(volume)) * sum(sizes.values())
    targets = compute_capped_targets(
        caps, weights(source_names) if callable(weights) else weights, total
    )
    quotas = {source: round(target) for source, target in targets.items()}
    flow = solve_min_cost_flow(
        {members: sizes[pattern] for members, pattern in patterns.items()},
        quotas,
        max_repeats,
    )

    allocations = [
        (patterns[members], source, amount)
        for source in source_names
        for members, amount in flow[source].items()
    ]
    summary = [
        (source, source_sizes[source], float(targets[source]), flow[source].total())
        for source in source_names
    ]
    return MixPlan(
        doc_sizes,
        create_literal_df(
            spark,
            summary,
            "source string, source_size long, target double, routed long",
        ),
        _assign_ring_ranges(ring, sizes, allocations),
        seed,
    )


def _source_pattern(sources: Column) -> Column:
    members = coalesce(sources.cast("array<string>"), array())
    return to_json(array_sort(array_distinct(members))).alias("pattern")


def _ring_position(seed: int) -> Column:
    return shiftrightunsigned(xxhash64(lit(seed), "doc_id"), 2).alias("place")


def _collect_pattern_sizes(ring: DataFrame) -> dict[str, int]:
    totals = (
        ring.groupBy("pattern")
        .agg(F.sum("size"))
        .orderBy("pattern")
        .limit(MAX_PATTERNS + 1)
        .collect()
    )
    if len(totals) > MAX_PATTERNS:
        raise ValueError(
            f"The documents have more than {MAX_PATTERNS} combinations of sources; use coarser sources."
        )
    return {pattern: total for pattern, total in totals}


def _assign_ring_ranges(
    ring: DataFrame,
    sizes: Mapping[str, int],
    allocations: list[tuple[str, Source, int]],
) -> DataFrame:
    """Assign each source of a pattern the ring range ``(after, through]``, which wraps around ``laps`` times."""
    allocated: Counter[str] = Counter()
    offset_ranges = []
    for pattern, source, amount in allocations:
        start, end = (
            divmod(offset, sizes[pattern])
            for offset in (allocated[pattern], allocated[pattern] + amount)
        )
        offset_ranges.append((pattern, source, end[0] - start[0], start[1], end[1]))
        allocated[pattern] += amount
    boundaries = _find_boundary_positions(
        ring,
        sorted({(pattern, offset) for pattern, *_, offset in offset_ranges if offset}),
    )
    ranges_by_pattern = defaultdict(list)
    for pattern, source, wraps, *offsets in offset_ranges:
        start_pos, end_pos = (
            boundaries[pattern, offset] if offset else -1 for offset in offsets
        )
        ranges_by_pattern[pattern].append(
            {"source": source, "laps": wraps, "after": start_pos, "through": end_pos}
        )
    json_rows = [
        (pattern, json.dumps(ranges)) for pattern, ranges in ranges_by_pattern.items()
    ]
    ranges_df = create_literal_df(
        ring.sparkSession, json_rows, "pattern string, stretches string"
    )
    schema = "array<struct<source string, laps int, after long, through long>>"
    return ranges_df.withColumn("stretches", from_json("stretches", schema))


def _find_boundary_positions(
    ring: DataFrame, offsets: list[tuple[str, int]]
) -> dict[tuple[str, int], int]:
    """Map each (pattern, cumulative size offset) to the last ring position whose midpoint precedes that offset."""

    def sum_preceding_sizes(order_col: str, *partition_cols: str) -> Column:
        return F.sum("size").over(
            Window.partitionBy(*partition_cols).orderBy(order_col)
        ) - col("size")

    ring = ring.withColumn("arc", expr(_RING_BUCKET_EXPR))
    buckets = ring.groupBy("pattern", "arc").agg(F.sum("size").alias("size"))
    boundary_buckets = (
        buckets.withColumn("arc_begins", sum_preceding_sizes("arc", "pattern"))
        .join(
            broadcast(
                create_literal_df(
                    ring.sparkSession, offsets, "pattern string, mark long"
                )
            ),
            "pattern",
        )
        .filter("arc_begins < mark AND mark <= arc_begins + size")
        .drop("size")
    )
    positions = (
        ring.join(broadcast(boundary_buckets), ["pattern", "arc"])
        .groupBy("pattern", "mark", "arc_begins", "place")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "begins",
            col("arc_begins") + sum_preceding_sizes("place", "pattern", "mark"),
        )
    )
    last_pos = expr(
        "coalesce(max(IF(2 * begins + size < 2 * mark, place, NULL)), min(place) - 1)"
    )
    return {
        (pattern, offset): pos
        for pattern, offset, pos in positions.groupBy("pattern", "mark")
        .agg(last_pos)
        .collect()
    }

"""Detect benchmark contamination in training documents using spaced seeds and only Spark SQL functions.

Text is lowercased and tokenized into runs of letters and digits; each Chinese or Japanese character is its own token.
A document is contaminated if some ``window`` consecutive tokens align with a benchmark item with at most
``substitutions`` mismatches. An item too short to reach that threshold must match in full.

A mask such as ``1111101`` hashes the tokens at its ones and skips those at its zeros. The masks are chosen so that,
for any placement of the substitutions, at least one mask fits in the window and avoids them all, so there are no false
negatives. Document seeds are prefiltered during the scan with a Bloom filter of the benchmark seeds. Each remaining
seed carries its surrounding tokens, which are used to verify the overlap.

Null and empty texts never match, either as documents or as items. Rows with the same ``doc_id``, including null, are
treated as one document. An empty benchmark flags no documents. Columns other than the id and ``text`` are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    array_sort,
    bit_count,
    col,
    collect_set,
    concat,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    transform,
    xxhash64,
    zip_with,
)

from spendlens.llm.frames import text_or_empty, anti_join
from spendlens.llm.sieve import BloomFilter
from spendlens.operators.scaling.joins import join_lookup, salted_join
from spendlens.session import checkpoint_df

_IDEOGRAPHS = r"\x{3040}-\x{9FFF}"
TOKEN_PATTERN = (
    rf"[\p{{L}}\p{{N}}\p{{M}}&&[^{_IDEOGRAPHS}]]+|[\p{{L}}&&[{_IDEOGRAPHS}]]"
)

# Padding for both ends of a token array. The values differ so that padded positions never count as matches.
_DOCUMENT_PADDING, _ITEM_PADDING = 0, 1


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, symbol in enumerate(mask) if symbol == "1"]


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap thresholds and seed masks. Validation rejects any set of masks that could miss an overlap."""

    masks: tuple[str, ...] = ("1111101", "1011000111")
    window: int = 13
    substitutions: int = 2
    # Shorter items are skipped because they occur too often in clean text to indicate contamination.
    min_item_tokens: int = 8

    def __post_init__(self) -> None:
        if not 0 <= self.substitutions < self.window <= 32:
            raise ValueError(
                "The window must hold more tokens than substitutions, and at most 32."
            )
        if any(
            set(mask) - {"0", "1"} or mask[:1] + mask[-1:] != "11"
            for mask in self.masks
        ):
            raise ValueError(
                "A mask is made of ones and zeros, and begins and ends with a one."
            )
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(self._avoids(mask, mismatches) for mask in self.masks):
                raise ValueError(
                    f"No mask avoids substitutions at the positions {mismatches}."
                )
        if self.min_item_tokens < self.shortest_span:
            raise ValueError("No mask fits into an item of min_item_tokens tokens.")

    @property
    def shortest_span(self) -> int:
        return min(map(len, self.masks))

    @property
    def reach(self) -> int:
        """Maximum offset of a seed, in tokens, from the start of a window that contains it."""
        return self.window - self.shortest_span

    def _avoids(self, mask: str, mismatches: tuple[int, ...]) -> bool:
        shifts = range(self.window - len(mask) + 1)
        return any(
            all(shift + offset not in mismatches for offset in _mask_offsets(mask))
            for shift in shifts
        )


def find_overlaps(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return one row per contaminated ``doc_id``, given a benchmark with ``item_id`` and ``text`` columns.

    ``seed_hits`` is the number of verified hits, ``matched_tokens`` is the maximum number of matches in any window, and
    ``item_ids`` lists the non-null ids of matched items. A passage shared by several items maps to the smallest id.
    """
    required_matches = least(
        lit(seeds.window - seeds.substitutions), _token_count(seeds)
    )
    item_seeds = checkpoint_df(
        _explode_seeds(benchmark, "item_id", _ITEM_PADDING, seeds)
        .filter(_token_count(seeds) >= seeds.min_item_tokens)
        .groupBy(
            "seed",
            _seed_context(seeds).alias("item_context"),
            required_matches.alias("needed"),
        )
        .agg(F.min("item_id").alias("item_id"))
    )
    prefiltered = BloomFilter(item_seeds, "seed").possible(
        _explode_seeds(documents, "doc_id", _DOCUMENT_PADDING, seeds), "seed"
    )
    candidates = prefiltered.select(
        "doc_id", "seed", _seed_context(seeds).alias("context")
    )
    return (
        salted_join(candidates, item_seeds, "seed")
        .withColumn("matched", _max_window_matches(seeds))
        .filter("matched >= needed")
        .groupBy("doc_id")
        .agg(
            F.count("*").alias("seed_hits"),
            F.max("matched").alias("matched_tokens"),
            array_sort(collect_set("item_id")).alias("item_ids"),
        )
    )


def build_contamination_report(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return each row's ``doc_id``, ``contaminated`` flag and ``find_overlaps`` metrics (zero or empty if clean)."""
    overlaps = checkpoint_df(find_overlaps(documents, benchmark, seeds))
    return join_lookup(documents.select("doc_id"), overlaps, ["doc_id"]).selectExpr(
        "doc_id",
        "seed_hits IS NOT NULL AS contaminated",
        "coalesce(seed_hits, 0) AS seed_hits",
        "coalesce(matched_tokens, 0) AS matched_tokens",
        "coalesce(item_ids, array()) AS item_ids",
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds = SpacedSeeds()
) -> DataFrame:
    """Return the uncontaminated rows of ``documents``, preserving the input schema."""
    return anti_join(
        documents,
        checkpoint_df(find_overlaps(documents, benchmark, seeds).select("doc_id")),
    )


def _explode_seeds(
    df: DataFrame, id_col: str, padding: int, seeds: SpacedSeeds
) -> DataFrame:
    """Return one row per position and mask. Codegen passes ``tokens`` by reference, so it is not copied per row."""
    hashes = transform(
        regexp_extract_all(lower(text_or_empty()), lit(TOKEN_PATTERN), 0),
        lambda token: xxhash64(token),
    )
    left_pad, right_pad = (
        array_repeat(lit(padding).cast("long"), count)
        for count in (seeds.reach, seeds.window)
    )
    positions = sequence(
        lit(0), greatest(_token_count(seeds) - seeds.shortest_span, lit(0))
    )
    seed_hashes = [
        xxhash64(
            lit(mask_id),
            *(
                get("tokens", col("position") + (seeds.reach + offset))
                for offset in _mask_offsets(mask)
            ),
        )
        for mask_id, mask in enumerate(seeds.masks)
    ]
    return (
        df.select(id_col, concat(left_pad, hashes, right_pad).alias("tokens"))
        .withColumn("position", explode(positions))
        .withColumn("seed", explode(array(*seed_hashes)))
    )


def _token_count(seeds: SpacedSeeds) -> Column:
    return size("tokens") - (seeds.reach + seeds.window)


def _seed_context(seeds: SpacedSeeds) -> Column:
    """Return the token slice covering every window that can contain the seed at ``position``."""
    return F.slice("tokens", col("position") + 1, seeds.reach + seeds.window)


def _max_window_matches(seeds: SpacedSeeds) -> Column:
    """Return the maximum number of matching tokens in any window of the two contexts, using a match bitmask."""

    def max_bit_count(bitmask: Column) -> Column:
        windows = (
            shiftright(bitmask, shift).bitwiseAND(2**seeds.window - 1)
            for shift in range(seeds.reach + 1)
        )
        return greatest(lit(0), *map(bit_count, windows))

    matches = zip_with(
        "context", "item_context", lambda left, right: (left == right).cast("long")
    )
    return aggregate(
        matches, lit(0).cast("long"), lambda acc, bit: acc * 2 + bit, max_bit_count
    )

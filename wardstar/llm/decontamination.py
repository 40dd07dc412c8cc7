"""Detect benchmark items in documents, even if fragmented or reordered, by greedy string tiling.

Tokens are lowercased alphanumeric runs, and a seed is an n-gram of `min_match` tokens. Every tile
starts with a seed that both sides share, so a single scan reduces each document to an excerpt: the
tokens covered by seeds that pass a Bloom filter of the benchmark. Excerpts are joined with items on
their seeds, and each candidate pair is tiled. The corpus itself is never shuffled.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    size,
)

from wardstar.llm.arrays import from_list_array, to_list_array
from wardstar.llm.tasks import select_id_and_text, map_batches, map_slices
from wardstar.llm.tiling import greedy_string_tiling
from wardstar.llm.words import split_alphanumeric_words, hash_ngrams
from wardstar.operators.joins import SkewAwareLookup, broadcast_if_small
from wardstar.sources.scratch import materialize

MIN_MATCH = 4
MIN_COVERAGE = 0.5

# Caps the Bloom filter at 16 MB. A fuller filter passes more false positives to the exact join.
_MAX_FILTER_WORDS = 1 << 21
_FILTER_WORDS_PER_SEED = 8

_TILE_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("item_start", "doc_start", "length")]
)
_TILED_SCHEMA = (
    "doc_id bigint, item_id bigint, coverage double,"
    " tiles array<struct<item_start: bigint, doc_start: bigint, length: bigint>>"
)


def _add_row_id(rows: DataFrame, name: str) -> DataFrame:
    return rows.withColumn(name, monotonically_increasing_id())


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_alphanumeric_words(pc.utf8_lower(texts))
    return words.hashes(), words.offsets


def _tokenize_items(min_match: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    tokens, offsets = _hash_tokens(batch["text"])
    seeds, starts = hash_ngrams(tokens, offsets, min_match)
    return pa.record_batch(
        {
            "item_id": batch["item_id"],
            "item_tokens": to_list_array(tokens, offsets),
            "seeds": to_list_array(seeds, np.searchsorted(starts, offsets)),
        }
    )


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a Bloom filter in which each seed sets two bits of one 64-bit word."""
    seeds = items.selectExpr("explode(seeds) AS seed")
    n_words = min(seeds.count() * _FILTER_WORDS_PER_SEED + 1, _MAX_FILTER_WORDS)
    set_bits = (
        seeds.groupBy(expr(f"shiftrightunsigned(seed, 12) % {n_words} AS word"))
        .agg(
            expr(
                "bit_or((1L << int(seed & 63)) | (1L << int((seed >> 6) & 63))) AS bits"
            )
        )
        .toArrow()
    )
    words = np.zeros(n_words, np.int64)
    words[set_bits["word"].to_numpy()] = set_bits["bits"].to_numpy()
    return words.view(np.uint64)


def _get_covered_positions(starts: np.ndarray, length: int) -> np.ndarray:
    """Return the distinct positions covered by spans with the given starts and length."""
    return np.unique(starts[:, None] + np.arange(length))


def _extract_excerpts(
    seed_filter: Broadcast, min_match: int, batch: pa.RecordBatch
) -> pa.RecordBatch:
    tokens, offsets = _hash_tokens(batch["text"])
    seeds, starts = hash_ngrams(tokens, offsets, min_match)
    words = seed_filter.value.take(
        ((seeds >> 12) % len(seed_filter.value)).view(np.int64)
    )
    is_hit = (words >> (seeds & 63)) & (words >> ((seeds >> 6) & 63)) & 1 == 1
    positions = _get_covered_positions(starts[is_hit], min_match)
    bounds = np.searchsorted(positions, offsets)
    excerpts = {
        "doc_id": batch["doc_id"],
        "tokens": to_list_array(tokens[positions], bounds),
        "positions": to_list_array(
            positions - np.repeat(offsets[:-1], np.diff(bounds)), bounds
        ),
        "seeds": to_list_array(seeds[is_hit], np.searchsorted(starts[is_hit], offsets)),
    }
    return pa.record_batch(excerpts).filter(np.diff(bounds) > 0)


def _select_discriminative_seeds(items: DataFrame, min_match: int) -> DataFrame:
    """Return `seed`, `item` and `needed`, pruning frequent seeds that no match depends on.

    An item's most frequent seeds are dropped as long as they cover fewer than `needed` tokens. Any
    document with enough coverage must share another seed, so boilerplate yields no candidate pairs.
    """
    seeds = items.selectExpr("item", "needed", "posexplode(seeds) AS (place, seed)")
    repeated_seeds = materialize(seeds.groupBy("seed").count().filter("count > 1"))
    seeds_with_counts = (
        SkewAwareLookup(repeated_seeds, ["seed"]).attach(seeds).fillna(1, ["count"])
    )
    covering_counts_sql = (
        f"slice(counts, greatest(at - {min_match} + 1, 1), least(at, {min_match}))"
    )
    positions_sql = f"sequence(1, size(counts) + {min_match} - 1)"
    max_counts_sql = (
        f"transform({positions_sql}, at -> array_max({covering_counts_sql}))"
    )
    return (
        seeds_with_counts.groupBy("item", "needed")
        .agg(expr("sort_array(collect_list(struct(place, seed, count))) AS seeds"))
        .withColumn("counts", col("seeds.count"))
        .withColumn("cutoff", expr(f"sort_array({max_counts_sql}, false)[needed - 1]"))
        .selectExpr("item", "needed", "cutoff", "inline(seeds)")
        .filter("count <= cutoff")
        .select("seed", "item", "needed")
        .distinct()
    )


def _find_tiles(
    item: np.ndarray, tokens: np.ndarray, positions: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Tile an excerpt against an item. Gaps and tokens missing from the item never match."""
    in_item = np.isin(tokens, item)
    text, doc_positions = [], []
    for token, position in zip(tokens[in_item].tolist(), positions[in_item].tolist()):
        if doc_positions and position > doc_positions[-1] + 1:
            text.append(None)
            doc_positions.append(position - 1)
        text.append(token)
        doc_positions.append(position)
    return [
        (p, doc_positions[t], length)
        for p, t, length in greedy_string_tiling(item.tolist(), text, min_match)
    ]


def _tile_pairs(
    min_match: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = (
            from_list_array(batch[name])
            for name in ("item_tokens", "tokens", "positions")
        )
        pairs = list(
            zip(*(np.split(values, offsets[1:-1]) for values, offsets in columns))
        )
        tilings = [_find_tiles(*pair, min_match) for pair in pairs]
        n_covered = np.array(
            [sum(length for _, _, length in tiles) for tiles in tilings]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "item_id": batch["item_id"],
                "coverage": n_covered / batch["item_tokens"].value_lengths().to_numpy(),
                "tiles": pa.array(tilings, pa.list_(_TILE_TYPE)),
            }
        )


def find_benchmark_overlaps(
    docs: DataFrame,
    benchmark: DataFrame,
    min_coverage: float = MIN_COVERAGE,
    min_match: int = MIN_MATCH,
) -> DataFrame:
    """Find pairs of documents and `benchmark` items (`item_id`, `text`) that meet `min_coverage`.

    Returns `doc_id`, `item_id`, `coverage` (the fraction of item tokens covered) and `tiles` (in
    token positions). Texts are searched in full, and the threshold is inclusive. A text that is
    null or has fewer than `min_match` tokens never matches. Null ids are passed through like any
    other id, and duplicate rows in either table count once.
    """
    tokenized = map_slices(
        select_id_and_text(benchmark, "item_id").distinct(),
        partial(_tokenize_items, min_match),
        "item_id bigint, item_tokens array<bigint>, seeds array<bigint>",
    )
    min_tokens = greatest(
        ceil(size("item_tokens") * min_coverage - 1e-9), lit(min_match)
    )
    eligible_items = tokenized.withColumn("needed", min_tokens).filter(
        "needed <= size(item_tokens)"
    )
    items = materialize(_add_row_id(eligible_items, "item"))

    seed_filter = docs.sparkSession.sparkContext.broadcast(_build_bloom_filter(items))
    excerpts = map_slices(
        select_id_and_text(docs),
        partial(_extract_excerpts, seed_filter, min_match),
        "doc_id bigint, tokens array<bigint>, positions array<bigint>, seeds array<bigint>",
    )
    excerpts = materialize(_add_row_id(excerpts.distinct(), "excerpt"))

    seeds = excerpts.selectExpr(
        "excerpt", "size(tokens) AS n_tokens", "explode(array_distinct(seeds)) AS seed"
    )
    seed_lookup = SkewAwareLookup(
        materialize(_select_discriminative_seeds(items, min_match)), ["seed"]
    )
    candidates = (
        seed_lookup.attach(seeds, "inner")
        .filter("n_tokens >= needed")
        .select("excerpt", "item")
    )
    item_lookup = SkewAwareLookup(
        items.select("item", "item_id", "item_tokens"), ["item"]
    )
    joined = item_lookup.attach(candidates.distinct(), "inner").join(
        excerpts.drop("seeds"), "excerpt"
    )
    tiled = map_batches(joined, partial(_tile_pairs, min_match), _TILED_SCHEMA)
    return tiled.filter(col("coverage") >= min_coverage)


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE
) -> DataFrame:
    """Return each row's `doc_id`, `contaminated`, `n_items` matched, best `item_id` and `coverage`.

    Ties are broken by the smallest item id. Uncontaminated rows have a null `item_id` and coverage
    0. Rows with the same id, including null, get the same result.
    """
    best_item_sql = "min(struct(-coverage AS lack, item_id)).item_id AS item_id"
    matches_by_doc = (
        find_benchmark_overlaps(docs, benchmark, min_coverage)
        .groupBy("doc_id", "item_id")
        .agg(F.max("coverage").alias("coverage"))
        .groupBy("doc_id")
        .agg(
            count("*").alias("n_items"),
            expr(best_item_sql),
            F.max("coverage").alias("coverage"),
        )
    )
    return (
        SkewAwareLookup(materialize(matches_by_doc), ["doc_id"])
        .attach(select_id_and_text(docs).select("doc_id"))
        .fillna(0, ["n_items", "coverage"])
        .selectExpr(
            "doc_id", "n_items > 0 AS contaminated", "n_items", "item_id", "coverage"
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE
) -> DataFrame:
    """Return the rows that `detect_contamination` does not flag, keeping all columns."""
    overlaps = find_benchmark_overlaps(docs, benchmark, min_coverage)
    contaminated_ids = broadcast_if_small(
        materialize(overlaps.select("doc_id").distinct())
    )
    return docs.join(
        contaminated_ids,
        docs["doc_id"].eqNullSafe(contaminated_ids["doc_id"]),
        "left_anti",
    )

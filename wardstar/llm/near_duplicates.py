"""Cluster near-duplicate documents by the weighted Jaccard similarity of their word shingles.

1. Collapse exact duplicates into one node, then bucket nodes by LSH bands of BagMinHash signatures.
2. Compare each node with the pivot (smallest node id) of each of its buckets. This is linear in the
   bucket size and resolves nearly all true duplicates.
3. In buckets that still contain several clusters, prune nodes with too few shingles in other
   clusters. This exact bound removes documents that only share a passage.
4. Compare the remaining nodes exhaustively across clusters, so bucket sizes are never capped.

Every edge is verified on the full multisets. With 32 bands of 5 rows, the false negative rate for a
pair at similarity 0.8 is three in a million.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    first,
    min_by,
    sha2,
    struct,
    unhex,
)

from wardstar.llm.arrays import (
    combine_hashes,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    to_list_array,
)
from wardstar.llm.bag_minhash import compute_signatures
from wardstar.llm.overlaps import ROUNDING_TOLERANCE, find_similarity_edges
from wardstar.llm.tasks import select_id_and_text, map_text_column
from wardstar.llm.words import hash_ngrams, split_on_whitespace
from wardstar.operators.components import connected_components
from wardstar.operators.joins import SkewAwareLookup, broadcast_if_small
from wardstar.sources.scratch import materialize

THRESHOLD = 0.8
SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 32, 5


def count_shingles(
    texts: pa.Array, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, their counts, and per-text offsets into both."""
    words = split_on_whitespace(pc.utf8_lower(texts))
    hashes = words.hashes()
    n_words = np.diff(words.offsets)
    short_rows = np.flatnonzero(n_words < n)
    word_idx = concat_ranges(words.offsets[short_rows], n_words[short_rows])
    short_hashes = row_sums(
        combine_hashes(hashes[word_idx], concat_ranges(0, n_words[short_rows])),
        lengths_to_offsets(n_words[short_rows]),
    )
    starts = lengths_to_offsets(np.maximum(n_words - n + 1, 0))
    shingles = np.insert(
        hash_ngrams(hashes, words.offsets, n)[0], starts[short_rows], short_hashes
    )
    offsets = lengths_to_offsets(np.maximum(n_words - n + 1, 1))
    for doc_shingles in np.split(shingles, offsets[1:-1]):
        doc_shingles.sort()
    is_boundary = np.append(shingles != np.roll(shingles, 1), True)
    is_boundary[offsets] = True
    bounds = np.flatnonzero(is_boundary)
    return shingles[bounds[:-1]], np.diff(bounds), np.searchsorted(bounds, offsets)


def _compute_sketches(
    n: int, bands: int, band_rows: int, texts: pa.Array
) -> pa.StructArray:
    shingles, counts, offsets = count_shingles(texts, n)
    signatures = compute_signatures(shingles, counts, offsets, bands * band_rows)
    # Each point belongs to a single signature component, so a band's sum also identifies the band.
    buckets = signatures.reshape(-1, band_rows).sum(axis=1)
    fields = row_sums(counts, offsets), to_list_array(
        buckets, np.arange(len(offsets)) * bands
    )
    return pa.StructArray.from_arrays(fields, ["weight", "buckets"])


def _enumerate_shingle_occurrences(n: int, texts: pa.Array) -> pa.ListArray:
    """Hash each shingle occurrence separately, reducing multiset overlap to set intersection."""
    shingles, counts, offsets = count_shingles(texts, n)
    occurrence_hashes = combine_hashes(
        np.repeat(shingles, counts), concat_ranges(0, counts)
    )
    return to_list_array(occurrence_hashes, lengths_to_offsets(counts)[offsets])


def _relabel(df: DataFrame, components: DataFrame) -> DataFrame:
    """Replace each `label` with the smallest label in its connected component."""
    lookup = SkewAwareLookup(components.withColumnRenamed("node", "label"), ["label"])
    relabelled = lookup.attach(df).withColumn("label", coalesce("component", "label"))
    return relabelled.drop("component")


def _build_pivot_groups(members: DataFrame) -> DataFrame:
    """Build one group per pivot, with the pivot as probe and its buckets' other nodes as targets."""
    columns = (
        "pivot AS team",
        "node",
        "node AS label",
        "weight",
        "node = pivot AS probes",
    )
    return members.selectExpr(*columns).distinct()


def _find_mixed_bucket_members(members: DataFrame) -> DataFrame:
    """Return the members of multi-label buckets, with the bucket's smallest label as `team`."""
    label_ranges = members.groupBy("bucket").agg(
        F.min("label").alias("team"), F.max("label").alias("last")
    )
    lookup = SkewAwareLookup(
        materialize(label_ranges.filter("team < last").drop("last")), ["bucket"]
    )
    return (
        lookup.attach(members, "inner")
        .select("team", "node", "label", "weight")
        .distinct()
    )


def _filter_candidates_by_overlap(
    candidates: DataFrame, bags: DataFrame, threshold: float
) -> DataFrame:
    """Keep candidates that share enough elements with other labels to possibly meet `threshold`."""
    nodes = candidates.select("node", "label").distinct()
    elements = nodes.join(bags, "node").selectExpr(
        "node", "label", "size(bag) AS weight", "explode(bag) AS element"
    )
    flagged = elements.groupBy("element").agg(
        expr("min(label) < max(label) AS is_common")
    )
    common = SkewAwareLookup(
        materialize(flagged.filter("is_common").select("element")), ["element"]
    )
    overlaps = common.attach(elements, "inner").groupBy("node", "weight").count()
    eligible = overlaps.filter(
        col("count") + ROUNDING_TOLERANCE >= threshold * col("weight")
    )
    return candidates.join(eligible, "node", "left_semi")


def _build_minority_probe_groups(candidates: DataFrame) -> DataFrame:
    """Emit every group member as a target, and those outside the largest cluster also as probes."""
    label_counts = candidates.groupBy("team", "label").count().groupBy("team")
    majority_labels = label_counts.agg(
        expr("max(struct(count, label)).label AS majority"),
        count("*").alias("n_classes"),
    )
    mixed = SkewAwareLookup(
        materialize(majority_labels.filter("n_classes > 1")), ["team"]
    )
    roles = "explode(IF(label = majority, array(false), array(false, true))) AS probes"
    return mixed.attach(candidates, "inner").selectExpr(
        "team", "node", "label", "weight", roles
    )


def _label_connected_components(
    nodes: DataFrame, texts: DataFrame, threshold: float, n: int
) -> DataFrame:
    """Add `label`, the smallest node id in each connected component of the similarity graph."""
    banded = nodes.select("node", "weight", explode("buckets").alias("bucket"))
    min_max_aggs = F.min("node").alias("pivot"), F.max("node").alias("last")
    buckets = banded.groupBy("bucket").agg(*min_max_aggs)
    pivots = SkewAwareLookup(
        materialize(buckets.filter("pivot < last").drop("last")), ["bucket"]
    )
    members = materialize(pivots.attach(banded, "inner"))
    member_ids = broadcast_if_small(
        materialize(members.selectExpr("node AS doc_id").distinct())
    )
    bag = map_text_column(
        "text", partial(_enumerate_shingle_occurrences, n), "array<bigint>"
    )
    bags = (
        texts.join(member_ids, "doc_id", "left_semi")
        .select("doc_id", bag)
        .toDF("node", "bag")
    )
    bags = materialize(bags.distinct())

    components = connected_components(
        find_similarity_edges(_build_pivot_groups(members), bags, threshold)
    )
    labelled = _relabel(nodes.withColumn("label", col("node")), components)
    non_pivots = _relabel(
        members.filter("node > pivot").withColumn("label", col("node")), components
    )
    candidates = materialize(
        _filter_candidates_by_overlap(
            materialize(_find_mixed_bucket_members(non_pivots)), bags, threshold
        )
    )
    if candidates.isEmpty():
        return labelled
    remaining_edges = find_similarity_edges(
        _build_minority_probe_groups(candidates), bags, threshold
    )
    return _relabel(labelled, connected_components(remaining_edges))


def cluster_near_duplicates(
    docs: DataFrame,
    threshold: float = THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    bands: int = BANDS,
    band_rows: int = BAND_ROWS,
) -> DataFrame:
    """Return each row's `doc_id` and `class_id`, the smallest id in its near-duplicate cluster.

    Clusters are connected components of texts with similarity at or above `threshold`. Shingles are
    n-grams of lowercased, whitespace-delimited words over the full text. A text with fewer than
    `shingle_words` words is a single shingle, so null, empty and blank texts form one cluster.

    Rows with a null id are excluded from clustering and get a null `class_id`. Rows that share an
    id are each clustered by their own text; texts with the same smallest id share a cluster.
    """
    texts = select_id_and_text(docs)
    sketch = map_text_column(
        "text",
        partial(_compute_sketches, shingle_words, bands, band_rows),
        "struct<weight: bigint, buckets: array<bigint>>",
    )
    digest = unhex(sha2("text", 256))
    sketched = materialize(
        texts.select("doc_id", digest.alias("digest"), sketch.alias("sketch"))
    )
    nodes = materialize(
        sketched.filter("doc_id IS NOT NULL")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("node"),
            count("*").alias("n_copies"),
            first("sketch").alias("sketch"),
        )
        .select("digest", "node", "n_copies", "sketch.*")
    )
    labelled = _label_connected_components(nodes, texts, threshold, shingle_words)
    duplicates = labelled.filter("n_copies > 1 OR label < node")
    cluster_lookup = SkewAwareLookup(
        materialize(duplicates.select("digest", "label")), ["digest"]
    )
    return cluster_lookup.attach(sketched.select("doc_id", "digest")).selectExpr(
        "doc_id", "IF(doc_id IS NULL, NULL, coalesce(label, doc_id)) AS class_id"
    )


def drop_near_duplicates(docs: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Keep the row with the smallest id in each cluster, preserving all columns.

    Ties on id are broken by the text that sorts first. Rows with a null id are always kept.
    """
    by_id = (
        cluster_near_duplicates(docs, threshold)
        .filter("doc_id IS NOT NULL")
        .groupBy("doc_id")
    )
    stats = by_id.agg(
        expr("bool_or(doc_id = class_id) AS stays"), count("*").alias("n_rows")
    )
    flagged = materialize(stats.filter("NOT stays OR n_rows > 1"))
    unique = docs.join(
        broadcast_if_small(flagged.select("doc_id")), "doc_id", "left_anti"
    )
    tied_rows = docs.join(
        broadcast_if_small(flagged.filter("stays")), "doc_id", "left_semi"
    )
    min_text_row = min_by(struct("*"), struct("text"))
    deduplicated = (
        tied_rows.groupBy("doc_id").agg(min_text_row.alias("row")).select("row.*")
    )
    return deduplicated.unionByName(unique)

"""Labelled training documents for classifiers, with size-bounded sampling."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, xxhash64

from wardstar.llm.tasks import select_id_and_text
from wardstar.operators.grouping import sum_columns
from wardstar.operators.joins import SkewAwareLookup
from wardstar.sources.scratch import cached

SAMPLE_ROWS = 10_000
SAMPLE_BYTES = 24 << 20

_SAMPLED_LABELS_SCHEMA = pa.schema({"doc_id": pa.int64(), "label": pa.int32()})


@dataclass(frozen=True)
class Sample:
    """Texts and labels in a deterministic random order, with class counts for the full dataset."""

    texts: pa.Array
    labels: np.ndarray
    class_rows: np.ndarray

    def prior_shift(self) -> float:
        """Return the offset from label 1 log-odds in the sample to those in all labelled rows."""
        class_weights = (self.class_rows + 1) / (
            np.bincount(self.labels, minlength=2) + 1
        )
        return float(np.log(class_weights[1] / class_weights[0]))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return np.exp(-np.logaddexp(0, -log_odds))


def _draw_sample(sizes: DataFrame, max_rows: int, max_bytes: int) -> list[dict]:
    sampled = []
    for row in sizes.orderBy(xxhash64("doc_id"), "doc_id").take(max_rows):
        if row.n_rows <= max_rows and row.n_bytes <= max_bytes:
            sampled.append(row.asDict())
            max_rows -= row.n_rows
            max_bytes -= row.n_bytes
    return sampled


class LabelledTexts:
    """Documents labelled 0 or 1 in the `label` column of `labels`.

    If an id has multiple labels, the maximum is used. Null ids never match.
    """

    def __init__(self, docs: DataFrame, labels: DataFrame, label: str):
        int_labels = labels.select("doc_id", col(label).cast("int").alias("label"))
        valid_labels = (
            int_labels.filter("label IN (0, 1)")
            .groupBy("doc_id")
            .agg(F.max("label").alias("label"))
        )
        self._texts = select_id_and_text(docs)
        self._labels = SkewAwareLookup(valid_labels, ["doc_id"], null_safe=False)

    def rows(self) -> DataFrame:
        """Return `doc_id`, `text` and `label` for all labelled documents."""
        return self._labels.attach(self._texts, "inner")

    def sample(self, max_rows: int, max_bytes: int) -> Sample:
        """Sample whole texts by id hash. Each class gets up to half of the row and byte limits.

        Selection uses only ids and sizes, so no text is shuffled.
        """
        lengths = self._texts.selectExpr("doc_id", "octet_length(text) AS n_bytes")
        by_doc = self._labels.attach(lengths, "inner").groupBy("doc_id", "label")
        with cached(
            by_doc.agg(count("*").alias("n_rows"), *sum_columns("n_bytes"))
        ) as sizes:
            class_rows = dict(sizes.groupBy("label").sum("n_rows").collect())
            strata = [sizes.filter(col("label") == label) for label in class_rows]
            sampled = [
                row
                for stratum in strata
                for row in _draw_sample(stratum, max_rows // 2, max_bytes // 2)
            ]
        sampled_labels = self._texts.sparkSession.createDataFrame(
            pa.Table.from_pylist(sampled, _SAMPLED_LABELS_SCHEMA)
        )
        rows = (
            self._texts.join(broadcast(sampled_labels), "doc_id")
            .select(F.hash("doc_id").alias("draw"), "text", "label")
            .toArrow()
            .sort_by([("draw", "ascending"), ("text", "ascending")])
        )
        pa.default_memory_pool().release_unused()
        return Sample(
            rows["text"].combine_chunks(),
            rows["label"].to_numpy(),
            np.array([class_rows.get(label, 0) for label in (0, 1)]),
        )

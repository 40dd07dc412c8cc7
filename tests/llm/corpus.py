"""Builders for small test corpora. All texts, insults and PII in these tests are synthetic."""

import random
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba ne ri to mu sel kan dor vi é ü lo".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n ",
    "x",
    "  two   spaces\n\n\nand\x0b\x0cmore  ",
    "NUL\x00inside, ÉCOLE İstanbul ß 日本語のテキスト 🙂    end　",
    "=" * 3000,
    "y" * 5000,
]

# Column names that the operators use internally, for testing name collisions.
CONFLICTING_COLUMN_NAMES = (
    "score label class_id node digest bag coverage item_id spans found ids start count row"
    " trains sha1 payload tree coded stays _key _salt"
).split()


def words(seed: int, count: int) -> list[str]:
    """Generate `count` random, mostly distinct words."""
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def generate_text(seed: int, n_words: int = 80) -> str:
    """Generate a text of `n_words` random words."""
    return " ".join(words(seed, n_words))


def table(spark: SparkSession, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a three-partition DataFrame, adding any `CONFLICTING_COLUMN_NAMES` not in `schema`."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    arrow_table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    extra_columns = {
        name: lit("extra")
        for name in CONFLICTING_COLUMN_NAMES
        if name not in arrow_schema.names
    }
    return spark.createDataFrame(arrow_table).repartition(3).withColumns(extra_columns)


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from `(doc_id, text)` rows using `table`."""
    return table(spark, "doc_id bigint, text string", rows)


def odd_rows(first_id: int = 9000) -> list[tuple[int | None, str | None]]:
    """Return rows with edge-case texts, a text exceeding a task's slice, a duplicate and a null id."""
    texts = [*EDGE_CASE_TEXTS, generate_text(-1, 200_000)]
    duplicate_row = first_id - 1, generate_text(-2)
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (None, generate_text(-3)),
    ]

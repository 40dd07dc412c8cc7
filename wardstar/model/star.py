"""Read interface to the star schema: the encounter fact table and its five dimensions."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from wardstar.model.dimensions import DIMENSIONS, REQUIRED_DIMENSIONS, Dimension
from wardstar.operators.joins import SkewAwareLookup
from wardstar.schemas import FACT, FACT_SCHEMA
from wardstar.sources.store import TableStore

# Maps report column names to the underlying dimension attributes.
REPORT_COLUMN_ALIASES = {
    "region": "hospital_service_area",
    "diagnosis": "apr_drg_description",
}


@dataclass(frozen=True)
class Star:
    """The fact table and five dimension tables from a single build."""

    dimensions: Mapping[Dimension, DataFrame]
    fact: DataFrame

    @classmethod
    def read(cls, store: TableStore) -> "Star":
        """Read the committed star schema from a store."""
        tables = {dim: store.read(dim.name, dim.schema) for dim in DIMENSIONS}
        return cls(tables, store.read(FACT, FACT_SCHEMA))

    def tables(self) -> dict[str, DataFrame]:
        """Return all six tables, keyed by name."""
        return {
            **{dim.name: table for dim, table in self.dimensions.items()},
            FACT: self.fact,
        }

    def create_views(self) -> None:
        """Register each table as a temporary view of the same name for `spark.sql`."""
        for name, table in self.tables().items():
            table.createOrReplaceTempView(name)

    def with_attributes(self, *names: str) -> DataFrame:
        """Add the named attributes to the fact table, joining only the dimensions needed."""
        df = self.fact
        missing = [name for name in dict.fromkeys(names) if name not in df.columns]
        for dimension, table in self.dimensions.items():
            select_exprs = [
                f"{REPORT_COLUMN_ALIASES.get(name, name)} AS {name}"
                for name in missing
                if REPORT_COLUMN_ALIASES.get(name, name) in dimension.columns
            ]
            if select_exprs:
                how = "inner" if dimension in REQUIRED_DIMENSIONS else "left"
                attributes = table.selectExpr(dimension.id_column, *select_exprs)
                df = SkewAwareLookup(
                    attributes, [dimension.id_column], null_safe=False
                ).attach(df, how)
        return df

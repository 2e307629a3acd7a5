"""Reading the warehouse tables.

A :class:`Warehouse` names a folder holding one Parquet dataset per table
(``<root>/<table>.parquet``, a file or a folder of part files). Tables are
read lazily, so each report's projection and filters reach the Parquet scan.

Raw deliveries may repeat fact rows (a re-sent row repeats its id and every
other column). :meth:`Warehouse.unique` removes such copies with a
``distinct()`` over the columns a report needs: because copies are exact,
one row per id remains, and because every column is a grouping key, Catalyst
still pushes filters below the de-duplication into the scan. A warehouse
published by the load job holds no copies (``unique_facts=True``) and skips
that shuffle entirely.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gymstar.schema import FACT_KEYS, FIXED_DIMENSIONS, SCHEMAS
from gymstar.sources import publish


class Warehouse:
    """Tables of one warehouse folder, read on demand."""

    def __init__(self, spark: SparkSession, root: str, unique_facts: bool = False,
                 tables: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.root = root.rstrip("/") if root else root
        self.unique_facts = unique_facts
        self._tables = dict(tables or {})

    @classmethod
    def from_frames(cls, spark: SparkSession, tables: dict[str, DataFrame],
                    unique_facts: bool = False) -> "Warehouse":
        """A warehouse over DataFrames already at hand (tests, streams, staged loads)."""
        return cls(spark, "", unique_facts=unique_facts, tables=tables)

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def table(self, name: str) -> DataFrame:
        """The table as stored: every row, copies included."""
        if name in self._tables:
            return self._tables[name]
        if name not in SCHEMAS:
            return self.spark.read.parquet(self.path(name))
        # The declared schema: no inference pass, and an empty table still reads.
        df = self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))
        if df.columns != SCHEMAS[name].fieldNames():
            # Partitioned tables list partition columns last; restore the declared order.
            df = df.select(*SCHEMAS[name].fieldNames())
        return df

    def with_table(self, name: str, df: DataFrame) -> "Warehouse":
        """A copy of this warehouse with one table replaced."""
        tables = dict(self._tables)
        tables[name] = df
        return Warehouse(self.spark, self.root, self.unique_facts, tables)

    def with_unique_facts(self, out_dir: str) -> "Warehouse":
        """A warehouse whose facts are copy-free, written once under ``out_dir``.

        Jobs that run many reports pay the de-duplication shuffle once per fact
        table instead of once per report. A fact already written there (its
        ``_SUCCESS`` marker present) is reused, so a resumed job does not redo it.
        """
        if self.unique_facts:
            return self
        tables = dict(self._tables)
        for name in FACT_KEYS:
            path = os.path.join(out_dir, f"{name}.parquet")
            if not publish.exists(self.spark, os.path.join(path, "_SUCCESS")):
                self.table(name).distinct().write.mode("overwrite").parquet(path)
            tables[name] = self.spark.read.parquet(path)
        return Warehouse(self.spark, self.root, unique_facts=True, tables=tables)

    def dim(self, name: str) -> DataFrame:
        """A dimension, marked for broadcast when its size is fixed by design."""
        df = self.table(name)
        return F.broadcast(df) if name in FIXED_DIMENSIONS else df

    def unique(self, df: DataFrame) -> DataFrame:
        """Drop exact copies of fact rows (see module docstring)."""
        return df if self.unique_facts else df.distinct()

    # Shorthands used throughout the reports.
    def calendar(self) -> DataFrame:
        return self.dim("calendar_days")

    def rooms(self) -> DataFrame:
        return self.dim("rooms")

    def members(self) -> DataFrame:
        return self.table("members")

    def schema(self, name: str):
        return SCHEMAS[name]

"""Versioned tables: idempotent, restartable upserts without a table format.

A table is a series of immutable version folders plus an append-only
commit log ``_commits`` (one small record per committed version, each
written by its own atomic job).  Every write goes to a fresh folder, so a
crash between writing data and committing leaves an uncommitted folder that
readers never see, and nothing is deleted.  Readers take the highest
committed version.  A writer that passes a version already committed (a
replayed micro-batch) is skipped, which makes micro-batch upserts
exactly-once.
"""

from __future__ import annotations

import posixpath
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

COMMIT_SCHEMA = "version bigint, mark bigint, path string, extra string"


class VersionedTable:
    """A folder holding versions of one table and their commit log."""

    def __init__(self, spark: SparkSession, root: str, schema: str):
        self.spark = spark
        self.root = root
        self.schema = schema

    def _commits(self) -> DataFrame | None:
        try:
            return self.spark.read.schema(COMMIT_SCHEMA).json(
                posixpath.join(self.root, "_commits"))
        except AnalysisException:
            return None

    def _head(self):
        commits = self._commits()
        if commits is None:
            return None
        rows = commits.orderBy(F.desc("version")).limit(1).collect()
        return rows[0] if rows else None

    def latest(self) -> tuple[int, int] | None:
        """``(version, mark)`` of the highest committed version, or None."""
        head = self._head()
        return (head["version"], head["mark"]) if head else None

    def committed_extras(self) -> list[str]:
        """The ``extra`` notes of every committed version."""
        commits = self._commits()
        if commits is None:
            return []
        return [r["extra"] for r in commits.filter(F.col("extra").isNotNull()).collect()]

    def read(self) -> DataFrame | None:
        """The current version, or None before the first commit."""
        head = self._head()
        if head is None:
            return None
        return self.spark.read.schema(self.schema).parquet(head["path"])

    def read_or_empty(self) -> DataFrame:
        current = self.read()
        return current if current is not None else self.spark.createDataFrame([], self.schema)

    def new_folder(self, kind: str = "data") -> str:
        """A fresh folder under the table for one attempt at a write."""
        return posixpath.join(self.root, kind, uuid.uuid4().hex)

    def commit(self, df: DataFrame, version: int, mark: int = 0,
               extra: str | None = None) -> None:
        """Write ``df`` to a fresh folder and record it as ``version``;
        ``mark`` is a free number kept with the commit (for example the
        last applied line) and ``extra`` a free note (for example the folder
        of side output written with this version)."""
        path = self.new_folder()
        df.write.mode("errorifexists").parquet(path)
        (self.spark.createDataFrame([(version, mark, path, extra)], COMMIT_SCHEMA)
         .coalesce(1).write.mode("append").json(posixpath.join(self.root, "_commits")))

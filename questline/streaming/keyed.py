"""An upsert log: the sink for streaming results keyed by some columns.

Each micro-batch's changed rows go to their own folder, committed by one
appended row in a small log, tagged with the batch id.  A replayed batch
(after a restart) finds its id already committed and writes nothing, so no
row is counted twice.  Reading takes, per key, the row of the latest batch.
Every so many batches the current rows are folded into one folder, from which
later reads start, so a read opens few folders however long the job has run.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from questline.sources.tables import is_missing

# ``folded``: the folder holds the current rows of this and all earlier batches.
_LOG_SCHEMA = "batch_id bigint, path string, schema_json string, folded boolean"
_BATCH = "_batch_id"
FOLD_EVERY = 16
FILES_PER_FOLDER = 4


@dataclass
class UpsertLog:
    spark: SparkSession
    root: str
    keys: tuple[str, ...]
    # Columns each batch folder is partitioned by; filters on them read only matching folders.
    partition_by: tuple[str, ...] = ()
    # For logs whose batches add up instead of replacing rows: merges the rows of several batches into the current ones.
    merge: Callable[[DataFrame], DataFrame] | None = None

    def _log_path(self) -> str:
        return f"{self.root.rstrip('/')}/_batches"

    def _commits(self) -> list:
        try:
            return self.spark.read.schema(_LOG_SCHEMA).parquet(self._log_path()).collect()
        except AnalysisException as error:
            if not is_missing(error):
                raise
            return []  # nothing committed yet

    def committed(self, batch_id: int) -> bool:
        return any(r["batch_id"] == batch_id for r in self._commits())

    def upsert(self, batch_id: int, rows: DataFrame) -> None:
        """Write the changed rows of one batch, unless that batch is already committed."""
        if self.committed(batch_id):
            return
        self._write(batch_id, rows.withColumn(_BATCH, F.lit(batch_id).cast("bigint")), folded=False)
        if len(self._live()) > FOLD_EVERY:
            self._write(batch_id, self._latest(), folded=True)

    def _write(self, batch_id: int, tagged: DataFrame, folded: bool) -> None:
        path = f"{self.root.rstrip('/')}/data/{'fold' if folded else 'batch'}-{batch_id:012d}-{uuid.uuid4().hex[:8]}"
        if self.partition_by:
            # Each folder gets a few files instead of one from every task.
            tagged = tagged.repartition(*self.partition_by, F.pmod(F.xxhash64(*self.keys), F.lit(FILES_PER_FOLDER)))
        writer = tagged.write.mode("errorifexists")
        if self.partition_by:
            writer = writer.partitionBy(*self.partition_by)
        writer.parquet(path)
        commit = {"batch_id": F.lit(batch_id).cast("bigint"), "path": F.lit(path), "schema_json": F.lit(tagged.schema.json()), "folded": F.lit(folded)}
        # A row made by Spark itself: one from Python would start a Python worker for every commit.
        self.spark.range(0, 1, 1, 1).select(*[value.alias(name) for name, value in commit.items()]).write.mode("append").parquet(self._log_path())

    def _live(self) -> list:
        """Commits that a read needs: the newest fold and the batches after it, one folder for each."""
        commits = self._commits()
        folds = [r for r in commits if r["folded"]]
        newest = max(folds, key=lambda r: r["batch_id"], default=None)
        live = {r["batch_id"]: r for r in reversed(commits) if not r["folded"] and (newest is None or r["batch_id"] > newest["batch_id"])}
        return [*filter(None, [newest]), *live.values()]

    def batch(self, batch_id: int) -> DataFrame:
        """The rows that one committed batch wrote."""
        commit = next(r for r in self._commits() if r["batch_id"] == batch_id and not r["folded"])
        schema = StructType.fromJson(json.loads(commit["schema_json"]))
        return self.spark.read.schema(schema).parquet(commit["path"]).drop(_BATCH)

    def read_all(self, where: Column | None = None) -> DataFrame:
        """Every committed row, batch tag dropped (for append-only use)."""
        return self._rows(where).drop(_BATCH)

    def read(self, where: Column | None = None) -> DataFrame:
        """Current rows: per key, the row written by the latest batch.

        ``where`` should test key columns (or partition columns) only, so
        that it selects whole keys and, on partition columns, prunes folders.
        """
        return self._latest(where).drop(_BATCH)

    def _latest(self, where: Column | None = None) -> DataFrame:
        rows = self._rows(where)
        if self.merge:
            newest = max(r["batch_id"] for r in self._live())
            return self.merge(rows.drop(_BATCH)).withColumn(_BATCH, F.lit(newest).cast("bigint"))
        latest = Window.partitionBy(*[F.col(k) for k in self.keys]).orderBy(F.col(_BATCH).desc())
        return rows.withColumn("_rn", F.row_number().over(latest)).filter(F.col("_rn") == 1).drop("_rn")

    def _rows(self, where: Column | None = None) -> DataFrame:
        commits = self._live()
        if not commits:
            raise FileNotFoundError(f"no committed batch under {self.root}")
        schema = StructType.fromJson(json.loads(commits[0]["schema_json"]))
        parts = []
        for commit in commits:
            part = self.spark.read.schema(schema).parquet(commit["path"]).select(*schema.names)
            parts.append(part if where is None else part.filter(where))
        return reduce(DataFrame.unionByName, parts)

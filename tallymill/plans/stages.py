"""Stage outputs of a job run, with completion markers for resuming it."""

import uuid
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallymill.session import settings
from tallymill.sources import files, folders
from tallymill.sources.tables import small_table

_RUN_MARKER = "_RUN"
_STAGE_COMPLETE_MARKER = "_COMPLETE"
# Rows are written once per stage. Parquet v2 delta-encodes positions, ids and times to save space.
_COMPACT_PARQUET = {"compression": "zstd", "parquet.writer.version": "v2"}
# Only Spark's V2 reader pushes counts down to Parquet footers; the default reader scans all rows.
_AGGREGATE_PUSHDOWN_CONF = {
    "spark.sql.sources.useV1SourceList": "avro,csv,json,kafka,orc,text",
    "spark.sql.parquet.aggregatePushdown": "true",
}
_FORMATS = {
    "compact": (partial(files.write_parquet, **_COMPACT_PARQUET), files.read_parquet),
    "parquet": (files.write_parquet, files.read_parquet),
    "csv": (files.write_csv, files.read_csv),
    "json": (files.write_json, files.read_json),
    "lines": (files.write_lines, files.read_lines),
}


@dataclass(frozen=True)
class Stages:
    """Store each dataset in its own directory and mark it complete once the write finishes.

    The marker is inside the directory, so an overwrite removes it. It contains the run token, so
    stale output from a previous run is never treated as complete.
    """

    spark: SparkSession
    root: str
    token: str
    attempt: int

    @classmethod
    def begin(
        cls, spark: SparkSession, root: str, run_id: str, resume: bool
    ) -> "Stages":
        """Start a new run or, if ``resume`` is set, the next attempt of ``run_id``."""
        if resume and (previous := cls.latest(spark, root, run_id)):
            token = previous.token
            attempt = previous.attempt + 1
        else:
            token, attempt = uuid.uuid4().hex, 1
        marker = {"run_id": run_id, "token": token, "attempt": attempt}
        folders.write_json(spark, f"{root}/{_RUN_MARKER}", marker)
        return cls(spark, root, token, attempt)

    @classmethod
    def latest(cls, spark: SparkSession, root: str, run_id: str) -> "Stages | None":
        """Return the latest attempt in ``root`` if it belongs to ``run_id``, otherwise ``None``."""
        marker = folders.read_json(spark, f"{root}/{_RUN_MARKER}")
        if marker and marker["run_id"] == run_id:
            return cls(spark, root, marker["token"], marker["attempt"])
        return None

    def path(self, name: str) -> str:
        """Return the dataset's directory."""
        return f"{self.root}/{name}"

    def written_by(self, name: str) -> int | None:
        """Return the attempt that completed the dataset, or ``None`` if incomplete in this run."""
        marker = self._note(name)
        return marker and marker["attempt"]

    def store(
        self,
        name: str,
        build: Callable[[], DataFrame],
        fmt: str = "compact",
        **options: object,
    ) -> DataFrame:
        """Build and write the dataset unless it is already complete, then read it back."""
        if not self._note(name):
            df = build()
            write, _ = _FORMATS[fmt]
            write(df, self.path(name), **options)
            marker = {
                "token": self.token,
                "attempt": self.attempt,
                "format": fmt,
                "schema": df.schema.jsonValue(),
            }
            folders.write_json(
                self.spark, f"{self.path(name)}/{_STAGE_COMPLETE_MARKER}", marker
            )
        return self.read(name)

    def read(self, name: str) -> DataFrame:
        """Read a completed dataset using the schema it was written with."""
        marker = self._note(name)
        if not marker:
            raise FileNotFoundError(f"This run hasn't completed the dataset {name}")
        _, read = _FORMATS[marker["format"]]
        return read(self.spark, self.path(name), StructType.fromJson(marker["schema"]))

    def inventory(self, names: Iterable[str]) -> DataFrame:
        """Return each ``dataset`` with its ``row_count`` and the ``attempt`` that wrote it.

        Counts are computed eagerly from the current files. For Parquet, only the footers are read.
        """
        with settings(self.spark, _AGGREGATE_PUSHDOWN_CONF):
            count_dfs = (
                self.read(name).agg(F.lit(name).alias("dataset"), F.count("*"))
                for name in names
            )
            row_counts = reduce(DataFrame.union, count_dfs).collect()
        # A pushed-down count returns null for an empty dataset.
        entries = (
            {
                "dataset": name,
                "row_count": row_count or 0,
                "attempt": self.written_by(name),
            }
            for name, row_count in row_counts
        )
        return small_table(self.spark, entries).withColumn(
            "attempt", F.col("attempt").cast("int")
        )

    def _note(self, name: str) -> dict | None:
        marker = folders.read_json(
            self.spark, f"{self.path(name)}/{_STAGE_COMPLETE_MARKER}"
        )
        return marker if marker and marker["token"] == self.token else None

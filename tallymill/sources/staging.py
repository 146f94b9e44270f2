"""The catalog staging area, with one Parquet dataset per platform."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.errors import ValidationError
from tallymill.functions.platforms import validate_platform
from tallymill.schemas import (
    FILE_POSITION_TYPES,
    PLATFORM_FLAGS,
    PLATFORMS,
    ROW_ORDER,
    TITLE_COLUMNS,
)
from tallymill.session import run_concurrently
from tallymill.sources import folders
from tallymill.sources.files import write_parquet

log = logging.getLogger(__name__)

_COLUMN_TYPES = {
    "platform": "string",
    "platform_rank": "int",
    ROW_ORDER: "bigint",
    **{name: "int" if name == "release_year" else "string" for name in TITLE_COLUMNS},
    **dict.fromkeys(PLATFORM_FLAGS, "boolean"),
    "delivery": "string",
}
_SCHEMA = ", ".join(
    f"{name} {data_type}"
    for name, data_type in (_COLUMN_TYPES | FILE_POSITION_TYPES).items()
)


@dataclass(frozen=True)
class StagingArea:
    """A table partitioned by platform, where each partition is overwritten independently."""

    spark: SparkSession
    path: str

    def replace(
        self, platform_dfs: Mapping[str, DataFrame], delivery: str = ""
    ) -> None:
        """Overwrite only the given platforms' partitions, even if their DataFrames are empty."""

        def write(platform: str, df: DataFrame) -> None:
            position_cols = (name for name in FILE_POSITION_TYPES if name in df.columns)
            staged_df = df.withColumn("delivery", F.lit(delivery)).select(
                *_COLUMN_TYPES, *position_cols
            )
            write_parquet(staged_df.drop("platform"), self._folder(platform))

        run_concurrently(
            self.spark, (partial(write, *entry) for entry in platform_dfs.items())
        )

    def read(self, with_places: bool = False) -> DataFrame:
        """Read all staged platforms. ``with_places`` adds the nullable CSV file position columns.

        A missing partition is skipped with a warning. An uncommitted one raises ValidationError,
        since merging without it would remove that platform's titles from the catalog.
        """
        committed_dirs = []
        for platform in PLATFORMS:
            partition_dir = self._folder(platform)
            if folders.is_committed(self.spark, partition_dir):
                committed_dirs.append(partition_dir)
            elif folders.exists(self.spark, partition_dir):
                raise ValidationError(f"The staged titles of {platform} are unfinished")
            else:
                log.warning("Skipping %s, which has no staged titles", platform)
        reader = self.spark.read.schema(_SCHEMA)
        if committed_dirs:
            reader = reader.option("basePath", self.path)
        return reader.parquet(*committed_dirs).select(
            *_COLUMN_TYPES, *(FILE_POSITION_TYPES if with_places else ())
        )

    def _folder(self, platform: str) -> str:
        return f"{self.path}/platform={validate_platform(platform)}"

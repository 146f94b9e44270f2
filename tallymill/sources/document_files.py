"""Reader for directories that contain one document per file."""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.sources import folders


def scan_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read each file as a row of ``file_name`` and binary ``content``. A missing path is an error.

    Spark lists empty files but returns no rows for them, so they are added from the file listing.
    """
    raw_df = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    paths_df = spark.createDataFrame(
        pa.table({"file": pa.array(raw_df.inputFiles(), pa.string())})
    )
    names_df = paths_df.select(
        folders.get_relative_path(spark, path, F.col("file")).alias("file_name")
    )
    name = folders.get_relative_path(spark, path, F.col("_metadata.file_path")).alias(
        "file_name"
    )
    docs_df = raw_df.select(name, "content")
    return docs_df.union(
        names_df.join(docs_df, "file_name", "left_anti").select("*", F.lit(b""))
    )

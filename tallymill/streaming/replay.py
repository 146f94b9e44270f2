"""Replay batch tables through a streaming job, for backfills or to test checkpoint recovery."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.scratch import new_scratch_path
from tallymill.session import run_concurrently
from tallymill.sources import folders
from tallymill.streaming.runner import Progress, read_parquet_stream


def replay(
    tables: Sequence[DataFrame],
    job: Callable[..., StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Split the tables into ``num_batches`` input batches and run the job after each one lands.

    ``job`` receives one stream per table and ``progress``. It stops after each batch and resumes
    from its checkpoint. Rows are assigned to batches by a hash of the first column, so they arrive
    out of event-time order and duplicates can span batches.
    """
    spark = tables[0].sparkSession
    root = new_scratch_path(spark, "replay")

    def stage_table(table_index: int, table: DataFrame) -> None:
        batch_index = F.pmod(F.xxhash64(table.columns[0]), F.lit(num_batches))
        writer = table.withColumn("delivery", batch_index).write.partitionBy("delivery")
        writer.parquet(f"{root}/waiting/{table_index}")
        folders.make_dirs(spark, f"{root}/inbox/{table_index}")

    run_concurrently(
        spark, (partial(stage_table, *entry) for entry in enumerate(tables))
    )
    streams = [
        read_parquet_stream(spark, f"{root}/inbox/{table_index}", table.schema)
        for table_index, table in enumerate(tables)
    ]
    for batch_index in range(num_batches):
        for table_index, table in enumerate(tables):
            staging_path = f"{root}/waiting/{table_index}/delivery={batch_index}"
            landing_path = f"{root}/inbox/{table_index}/{batch_index}"
            if folders.exists(spark, staging_path):
                folders.move(spark, staging_path, landing_path)
            else:
                table.limit(0).write.parquet(landing_path)
        job(*streams, progress=Progress(f"{root}/progress")).awaitTermination()

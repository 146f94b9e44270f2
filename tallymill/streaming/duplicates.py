"""Streaming deduplication by key, with no limit on how late a duplicate can arrive."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def first_arrivals(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate by ``keys``, keeping the first row to arrive. Nulls compare as equal.

    Streaming ``dropDuplicates`` shuffles every row, so a hot key with a third of a batch would
    go to a single task. To avoid this skew, each Arrow batch is deduplicated before the shuffle.
    """
    keys = list(keys)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "_row", [np.arange(len(batch))]
            )
            first_rows = indexed.group_by(keys, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_rows["_row_min"].combine_chunks())

    return stream.mapInArrow(deduplicate_batches, stream.schema).dropDuplicates(keys)

"""Pairwise comparison of a group's probes and members in bounded tiles, for any group size."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.llm.common.arrays import lengths_to_offsets, find_runs
from tallymill.operators.lookup import Lookup
from tallymill.session import ship_package_to_workers, get_shuffle_partitions

# A tile's row slices: (members, probes).
Tile = tuple[slice, slice]


def assign_tiles(rows: DataFrame, group_col: str, tile_size: int) -> DataFrame:
    """Replicate rows so that each probe-member pair in a group occurs in exactly one ``tile``.

    ``rows`` must have ``doc_id`` and ``is_probe``. A tile holds up to about ``tile_size`` rows per
    side. Groups with no probes or no members are dropped.
    """
    is_probe = F.col("is_probe")
    group_sizes = rows.groupBy(group_col).agg(
        F.ceil(F.count_if(is_probe) / tile_size).alias("probe_slices"),
        F.ceil(F.count_if(~is_probe) / tile_size).alias("member_slices"),
        F.count("*").alias("rows"),
    )
    num_slices = F.when(is_probe, F.col("probe_slices")).otherwise(
        F.col("member_slices")
    )
    num_replicas = F.col("probe_slices") + F.col("member_slices") - num_slices
    slice_id = F.pmod(F.xxhash64("doc_id"), num_slices)
    tile = F.when(is_probe, F.xxhash64(group_col, slice_id, "other")).otherwise(
        F.xxhash64(group_col, "other", slice_id)
    )
    return (
        Lookup.of(group_sizes, [group_col], "rows")
        .attach(rows, spread_by="doc_id")
        .filter("probe_slices > 0 AND member_slices > 0")
        .withColumn("other", F.explode(F.sequence(F.lit(0), num_replicas - 1)))
        .select(tile.alias("tile"), *rows.columns)
    )


def map_tiles(
    tiles: DataFrame,
    compare: Callable[[pa.Table, list[Tile]], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Call ``compare`` on batches of complete tiles, passing their rows and each tile's slices."""

    def compare_tiles(table: pa.Table) -> pa.RecordBatch:
        starts, lengths = find_runs(table["tile"].to_numpy())
        ends = starts + lengths
        probes_before = lengths_to_offsets(table["is_probe"].to_numpy())
        probe_starts = ends - (probes_before[ends] - probes_before[starts])
        bounds = zip(starts.tolist(), probe_starts.tolist(), ends.tolist())
        return compare(
            table, [(slice(start, mid), slice(mid, end)) for start, mid, end in bounds]
        )

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in filter(len, batches):
            table = pa.Table.from_batches([*pending, batch])
            last_tile_start = find_runs(table["tile"].to_numpy())[0][-1]
            if last_tile_start:
                yield compare_tiles(table[:last_tile_start])
            pending = table[last_tile_start:].to_batches()
        if pending:
            yield compare_tiles(pa.Table.from_batches(pending))

    ship_package_to_workers(tiles.sparkSession)
    partitioned_df = tiles.repartition(
        get_shuffle_partitions(tiles.sparkSession), "tile"
    )
    return partitioned_df.sortWithinPartitions("tile", "is_probe").mapInArrow(
        process_partition, schema
    )

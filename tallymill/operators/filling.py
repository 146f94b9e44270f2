"""Impute missing values with forward fill or the column mean."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallymill.functions.money import finite_or_null
from tallymill.schemas import FILE_POSITION_TYPES, ROW_ORDER
from tallymill.scratch import materialize_with_metrics

_BLOCK_BITS = 12


def forward_fill(
    table: DataFrame,
    column: str,
    default: object = None,
    order: str = ROW_ORDER,
    block_bits: int = _BLOCK_BITS,
) -> DataFrame:
    """Fill nulls in ``column`` with the previous non-null value, or ``default`` if there is none.

    ``order`` must be a unique integer column and may have gaps of any size. No window partition
    exceeds ``2 ** block_bits`` rows. Only the rows to fill are shuffled in full; the others
    contribute just their position and value.
    """
    is_missing = F.col(column).isNull()
    other_cols = (name for name in table.columns if name not in (order, column))
    masked_df = table.withColumns(
        {name: F.when(is_missing, F.col(name)) for name in other_cols}
    )
    missing_df = _with_previous_non_null(masked_df, order, column, block_bits).filter(
        is_missing
    )
    filled_df = missing_df.withColumn(column, F.coalesce("_earlier", F.lit(default)))
    return table.filter(~is_missing).union(filled_df.select(*table.columns))


def _with_previous_non_null(
    table: DataFrame, order: str, column: str, block_bits: int
) -> DataFrame:
    """Add ``_earlier``, the last non-null value at a lower ``order``.

    Each row looks within its own block of positions, then falls back to the last non-null value
    of the preceding blocks. The fallback is computed recursively on a table with one row per
    block, until that table fits in a single block.
    """
    blocked_df = table.withColumn(
        "_block", F.shiftright(F.col(order).cast("long"), block_bits)
    )
    last_value = F.max_by(column, F.when(F.col(column).isNotNull(), F.col(order)))
    block_values_df, metrics = materialize_with_metrics(
        blocked_df.groupBy(F.col("_block").alias("_position")).agg(
            last_value.alias("_value")
        ),
        blocks=F.count("*"),
    )
    if metrics["blocks"] > 1 << block_bits:
        block_values_df = _with_previous_non_null(
            block_values_df, "_position", "_value", block_bits
        )
    else:
        block_values_df = block_values_df.withColumn(
            "_earlier", _previous_non_null("_value", Window.orderBy("_position"))
        )
        block_values_df = F.broadcast(block_values_df)
    fallback_df = block_values_df.select(
        F.col("_position").alias("_block"), F.col("_earlier").alias("_outer")
    )

    return (
        blocked_df.withColumn(
            "_inner",
            _previous_non_null(column, Window.partitionBy("_block").orderBy(order)),
        )
        .join(fallback_df, "_block", "left")
        .select(*table.columns, F.coalesce("_inner", "_outer").alias("_earlier"))
    )


def _previous_non_null(column: str, ordered: WindowSpec) -> Column:
    return F.last(column, ignorenulls=True).over(
        ordered.rowsBetween(Window.unboundedPreceding, -1)
    )


def mean_fill(table: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Replace null and non-finite numbers with their column's unrounded mean.

    Defaults to all numeric columns except the row position columns.
    """
    if columns is None:
        numeric_cols = (
            field.name
            for field in table.schema
            if isinstance(field.dataType, NumericType)
        )
        columns = [
            name
            for name in numeric_cols
            if name not in (ROW_ORDER, *FILE_POSITION_TYPES)
        ]
    if not columns:
        return table
    means = table.agg(
        F.struct(*(F.avg(finite_or_null(name)).alias(name) for name in columns))
    ).scalar()
    return table.withColumns(
        {name: F.coalesce(finite_or_null(name), means[name]) for name in columns}
    )

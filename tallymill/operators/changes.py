"""Change detection between an existing table and incoming rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import concat_matching_names, null_safe_join_condition

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"


def detect_changes(old: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return one row per changed non-null key, with its ``change_type`` and ``changed_columns``.

    Inserts and updates hold the new values; deletes hold the old values.
    """
    value_cols = [name for name in new.columns if name not in keys]
    before, after = F.col("_old"), F.col("_new")
    joined = old.select(*keys, F.struct(*value_cols).alias("_old")).join(
        new.select(*keys, F.struct(*value_cols).alias("_new")), list(keys), "full"
    )
    change_type = (
        F.when(before.isNull(), INSERT).when(after.isNull(), DELETE).otherwise(UPDATE)
    )
    changed_cols = concat_matching_names(
        {name: ~before[name].eqNullSafe(after[name]) for name in sorted(value_cols)}
    )
    latest_values = F.coalesce(after, before)
    return joined.filter(~before.eqNullSafe(after)).select(
        *keys,
        *(latest_values[name].alias(name) for name in value_cols),
        change_type.alias("change_type"),
        F.when(change_type == UPDATE, changed_cols)
        .otherwise("")
        .alias("changed_columns"),
    )


def filter_new_rows(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key is not in ``existing``, using a null-safe anti join."""
    return rows.join(
        existing, null_safe_join_condition(rows, existing, keys), "left_anti"
    )


def filter_new_or_updated_rows(
    rows: DataFrame, existing: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the rows that have a new key or sort after the existing row by ``order_by``."""
    is_stale = F.struct(*(rows[name] for name in order_by)) <= F.struct(
        *(existing[name] for name in order_by)
    )
    return rows.join(
        existing, null_safe_join_condition(rows, existing, keys) & is_stale, "left_anti"
    )

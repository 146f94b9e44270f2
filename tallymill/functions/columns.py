"""Helpers for naming and composing columns."""

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return F.col(col) if isinstance(col, str) else col


def quoted(name: str) -> str:
    """Quote a column name that comes from data and may contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named_struct(**fields: object) -> Column:
    """Build a struct from named columns or literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def explode_rows(rows: Iterable[Mapping[str, object]]) -> Column:
    """Explode each input row into the given rows of columns or literals."""
    return F.inline(F.array(*(named_struct(**row) for row in rows)))


def once(expr: Column) -> Column:
    """Evaluate an expensive expression only once per row.

    Predicate pushdown inlines a projected expression into every downstream filter on it. Spark
    doesn't inline across a generator, so the expression is wrapped in a one-element ``explode``.
    """
    return F.explode(F.array(expr))


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, in the given order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def null_safe_join_condition(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> Column:
    """Build an equi-join condition that treats null keys as equal."""
    return reduce(
        operator.and_, (left[key].eqNullSafe(right[key]) for key in join_keys)
    )

"""Deduplicate rows by key, detect duplicate keys and inject synthetic duplicates."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.windows import running_total
from tallymill.operators.lookup import Lookup
from tallymill.schemas import ROW_ORDER
from tallymill.scratch import stored

# ``inject_duplicates`` ranks its sampling hashes in at most 2**18 equal-width ranges.
_MAX_RANGE_BITS = 18
_ROWS_PER_RANGE = 1024
# A ``RepeatFilter`` has at most 2**20 words, and each key sets four bits in one word.
_FILTER_WORD_BITS = 20
_MARKS_PER_KEY = 4

MAY_REPEAT = "_may_repeat"


def keep_first(df: DataFrame, keys: Sequence[str], order: str = ROW_ORDER) -> DataFrame:
    """Deduplicate by key, keeping the row with the lowest ``order``.

    Null keys compare equal, and ``order`` must be unique. This uses an aggregation rather than a
    window, so duplicates are combined before the shuffle and unused columns are pruned.
    """
    value_cols = [name for name in df.columns if name not in (*keys, order)]
    first_values = (F.min_by(name, order).alias(name) for name in value_cols)
    return (
        df.groupBy(*keys)
        .agg(F.min(order).alias(order), *first_values)
        .select(*df.columns)
    )


def keep_last(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate by key, keeping the last row by the ``order`` columns. Null keys compare equal."""
    value_cols = [name for name in df.columns if name not in keys]
    last_row = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_last")
    return df.groupBy(*keys).agg(last_row).select(*keys, "_last.*").select(*df.columns)


@dataclass(frozen=True)
class RepeatFilter:
    """A Bloom filter of a table's duplicate keys. Null keys compare equal.

    Its size is bounded, so false positives become common at tens of millions of duplicate keys.
    """

    keys: tuple[str, ...]
    words: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, keys: Sequence[str], store: bool = False
    ) -> "RepeatFilter":
        """Build the filter by counting key hashes.

        ``store`` materializes it eagerly to avoid recomputing it on every action.
        """
        key_hash = F.xxhash64(*keys)
        duplicate_hashes_df = (
            df.groupBy(key_hash.alias("_hash")).count().filter(F.col("count") > 1)
        )
        word_index, mask = _filter_word_and_mask(F.col("_hash"))
        words_df = duplicate_hashes_df.groupBy(word_index.alias("_word")).agg(
            F.bit_or(mask).alias("_marks")
        )
        return cls(
            tuple(keys),
            stored(words_df, "repeats", dictionary=False) if store else words_df,
        )

    def flag(self, df: DataFrame) -> DataFrame:
        """Add ``MAY_REPEAT``, true for every row with a duplicate key and for false positives."""
        word_index, mask = _filter_word_and_mask(F.xxhash64(*self.keys))
        joined_df = df.join(
            F.broadcast(self.words), word_index == F.col("_word"), "left"
        )
        is_candidate = F.col("_marks").bitwiseAND(mask).eqNullSafe(mask)
        return joined_df.withColumn(MAY_REPEAT, is_candidate).drop(*self.words.columns)


@dataclass(frozen=True)
class DuplicateSplit:
    """Unpacks into unique rows and duplicate candidates. Use ``flagged`` to read both in one scan."""

    flagged: DataFrame

    def __iter__(self) -> Iterator[DataFrame]:
        for condition in (~F.col(MAY_REPEAT), F.col(MAY_REPEAT)):
            yield self.flagged.filter(condition).drop(MAY_REPEAT)


def split_duplicate_candidates(
    df: DataFrame,
    keys: Sequence[str],
    store_filter: bool = False,
    repeats: RepeatFilter | None = None,
) -> DuplicateSplit:
    """Split rows into those with a guaranteed unique key and duplicate candidates.

    Null keys compare equal. Only key hashes are shuffled. Duplicate hashes are added to a broadcast
    :class:`RepeatFilter`, so the candidates include every row with a duplicate key, plus some false
    positives. ``store_filter`` materializes the filter eagerly so that actions on the two outputs
    don't each rebuild it. Pass ``repeats`` to reuse a filter built from the same values of some or
    all of the keys.
    """
    repeats = repeats or RepeatFilter.of(df, keys, store_filter)
    if not set(repeats.keys) <= set(keys):
        raise ValueError(f"The filter's keys must be some of {', '.join(keys)}")
    return DuplicateSplit(repeats.flag(df))


def _filter_word_and_mask(key_hash: Column) -> tuple[Column, Column]:
    """Return the Bloom filter word index and bitmask for a hash."""
    bit_positions = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_MARKS_PER_KEY)
    )
    masks = (
        F.call_function("shiftleft", F.lit(1).cast("long"), bit)
        for bit in bit_positions
    )
    word_index = F.shiftrightunsigned(key_hash, 64 - _FILTER_WORD_BITS)
    return word_index, reduce(lambda a, b: a.bitwiseOR(b), masks)


def find_duplicate_keys(
    df: DataFrame, keys: Sequence[str], order: str = ROW_ORDER
) -> DataFrame:
    """Return the rows that duplicate an earlier row's non-null key.

    ``first_<order>`` identifies the first row with that key.
    """
    first_order_col = f"first_{order}"
    duplicate_keys_df = (
        df.groupBy(*keys)
        .agg(F.min(order).alias(first_order_col), F.count("*").alias("_rows"))
        .filter(F.col("_rows") > 1)
    )
    joined_df = Lookup.of(duplicate_keys_df, keys, "_rows").attach(df, spread_by=order)
    return joined_df.filter(F.col(order) > F.col(first_order_col)).select(
        *df.columns, first_order_col
    )


def inject_duplicates(
    df: DataFrame, share: float = 0.02, seed: int = 42, order: str = ROW_ORDER
) -> DataFrame:
    """Append copies of exactly ``floor(share * n)`` distinct rows to test deduplication.

    The rows with the lowest seeded hash of ``order`` are copied, so the sample doesn't depend on
    partitioning. Copies are numbered sequentially after the maximum ``order``; ``source_<order>``
    identifies the original row and ``is_copy`` flags the copies. Hashes are ranked within ranges,
    and only the ranges that overlap the sample are shuffled.
    """
    if not 0 <= share <= 1:
        raise ValueError("share must lie between 0 and 1")
    row_count, max_order = df.agg(F.count("*"), F.max(order)).first()
    sample_size = int(row_count * Decimal(str(share)))
    range_bits = min(
        max((row_count // _ROWS_PER_RANGE).bit_length(), 1), _MAX_RANGE_BITS
    )
    sample_hash = F.xxhash64(order, F.lit(seed))
    bucketed_df = df.withColumn("_range", F.shiftright(sample_hash, 64 - range_bits))
    ranges_df = (
        bucketed_df.groupBy("_range")
        .count()
        .select(
            "_range",
            running_total("count", Window.orderBy("_range"), lag=1).alias("_before"),
        )
        .filter(F.col("_before") < sample_size)
    )
    rank = F.col("_before") + F.row_number().over(
        Window.partitionBy("_range").orderBy(sample_hash, order)
    )
    ranked_df = bucketed_df.join(F.broadcast(ranges_df), "_range").withColumn(
        "_rank", rank
    )

    source_order = F.col(order).alias(f"source_{order}")
    value_cols = [name for name in df.columns if name != order]
    duplicates_df = ranked_df.filter(F.col("_rank") <= sample_size).select(
        (F.col("_rank") + max_order).alias(order),
        source_order,
        F.lit(True).alias("is_copy"),
        *value_cols,
    )
    return df.select(
        order, source_order, F.lit(False).alias("is_copy"), *value_cols
    ).unionByName(duplicates_df)

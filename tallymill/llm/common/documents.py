"""Document identity columns, and sampling of labelled documents for classifier training."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Non-null composite key for joining results back to their document. Duplicate rows match on
# both columns; rows that only share an id don't.
IDENTITY_COLUMNS = ("doc_order", "doc_key")

_MAX_DOC_ORDER = 2**63 - 1


def doc_order() -> Column:
    """Return ``doc_id`` as a sort key that orders null ids last."""
    return F.coalesce(F.col("doc_id").cast("long"), F.lit(_MAX_DOC_ORDER)).alias(
        "doc_order"
    )


def doc_id_from_order(order: Column) -> Column:
    """Convert a ``doc_order`` back to its nullable document id."""
    return F.when(order != _MAX_DOC_ORDER, order)


def build_identity_columns(*extra_cols: str) -> list[Column]:
    """Build the ``IDENTITY_COLUMNS`` from ``doc_id``, ``text`` and any ``extra_cols``."""
    return [doc_order(), F.xxhash64("doc_id", "text", *extra_cols).alias("doc_key")]


def deduplicate_documents(df: DataFrame) -> DataFrame:
    """Deduplicate on ``IDENTITY_COLUMNS``. Spark drops task-local duplicates before the shuffle."""
    row_num = F.row_number().over(
        Window.partitionBy(*IDENTITY_COLUMNS).orderBy(*IDENTITY_COLUMNS)
    )
    return df.withColumn("_copy", row_num).filter(F.col("_copy") == 1).drop("_copy")


def assign_fold(num_folds: int) -> Column:
    """Assign a cross-validation fold: CRC-32 of ``doc_id`` as a string, modulo ``num_folds``."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, label_col: str, size: int
) -> DataFrame:
    """Sample up to ``size`` ids by hash, returning ``doc_id``, ``text`` and a boolean ``label``.

    Null labels are ignored. A duplicated id keeps its highest label and its first text in sort
    order. The sampled labels are broadcast, so only sampled texts are shuffled.
    """
    sampled_labels = (
        labels.filter(F.col("doc_id").isNotNull() & F.col(label_col).isNotNull())
        .groupBy("doc_id")
        .agg((F.max(F.col(label_col).cast("int")) > 0).alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(size)
    )
    row_num = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    return (
        documents.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .withColumn("version", row_num)
        .filter(F.col("version") == 1)
        .drop("version")
    )

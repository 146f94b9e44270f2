"""Incremental cohort retention. Late data can reassign a customer to an earlier cohort."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallymill.functions.columns import explode_rows
from tallymill.functions.dates import month_start
from tallymill.operators import cohorts
from tallymill.sources.keyed_table import KeyedTable
from tallymill.streaming.duplicates import first_arrivals
from tallymill.streaming.runner import Progress, start


def keep_retention(
    transactions: DataFrame, path: str, progress: Progress
) -> StreamingQuery:
    """Maintain the retention table, keyed by cohort and period. Cost scales with batch size."""
    spark = transactions.sparkSession
    sink = partial(apply_batch, KeyedTable(spark, path, cohorts.COHORT_PERIOD_KEY))
    writer = (
        _compute_cohort_deltas(transactions)
        .writeStream.outputMode("update")
        .foreachBatch(sink)
    )
    return start(spark, writer, progress)


def _compute_cohort_deltas(transactions: DataFrame) -> DataFrame:
    """Emit a retraction and an addition for each customer with a new active month.

    The retraction has the previous ``months`` and ``step`` -1; the addition has all months and +1.

    State holds each customer's active months, so it is bounded by the calendar. Each month is
    tagged with its micro-batch timestamp to distinguish new months from previously seen ones.
    """
    batch_timestamp = F.current_timestamp()
    activity = cohorts.drop_missing_customer_or_date(transactions).select(
        "customer_id", month_start("transaction_date").alias("month")
    )
    history = (
        first_arrivals(activity, activity.columns)
        .withColumn("since", batch_timestamp)
        .groupBy("customer_id")
        .agg(F.collect_list(F.struct("month", "since")).alias("visits"))
    )
    previous_visits = F.filter(
        "visits", lambda visit: visit["since"] != batch_timestamp
    )
    retraction = {"months": F.sort_array(previous_visits["month"]), "step": -1}
    addition = {"months": F.sort_array("visits.month"), "step": 1}
    return history.select(explode_rows([retraction, addition]))


def apply_batch(retention: KeyedTable, moves: DataFrame, batch_id: int) -> None:
    """Apply the deltas in ``moves`` to the customer counts per cohort and period.

    Reads the table version from before this batch, so retries are idempotent.
    """
    counts = cohorts.cells(
        cohorts.explode_active_months(moves), F.sum("step").alias("customers")
    )
    if retention.exists(before=batch_id):
        counts = (
            counts.unionByName(retention.read(before=batch_id).select(*counts.columns))
            .groupBy(*cohorts.COHORT_PERIOD_KEY)
            .agg(F.sum("customers").alias("customers"))
        )
    retention.replace(
        cohorts.with_retention(counts.filter(F.col("customers") > 0)), batch_id
    )

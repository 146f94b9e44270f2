"""Build and flatten the summary document of a transaction analysis."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import explode_rows, named_struct
from tallymill.operators.periods import INSIGHTS

# Static metadata describing the daily job's structure, included in every summary.
RUN_CONSTANTS = {
    "total_processing_stages": 9,
    "data_quality_checks": 3,
    "feature_engineering_steps": 3,
    "analysis_components": 3,
}

FIGURES_SCHEMA = """
    cohort_analysis map<string, double>,
    transaction_insights map<string, map<string, map<string, double>>>,
    trend_analysis map<
        string, struct<recent_growth_rate: double, trend_direction: string, volatility: double>
    >
"""


def _collect_map(key: Column, value: Column) -> Column:
    """Aggregate rows into a map sorted by key, skipping null keys."""
    entries = F.collect_list(F.when(key.isNotNull(), F.struct(key, value)))
    return F.map_from_entries(F.sort_array(entries))


def analysis_summary(
    cohort_summary: DataFrame,
    insights: DataFrame,
    trends: DataFrame,
    run_time: datetime,
) -> DataFrame:
    """Combine the cohort, insight and trend results into one nested row.

    The row has one entry per weekday, month, transaction type and rolling metric. Types are free
    text with unbounded cardinality, so their entries stay in the task that writes the document.
    The two fixed-size sections are passed to that task as scalar subqueries.
    """

    def build_section(insight: str) -> Column:
        group_key = F.when(F.col("insight") == insight, F.col("group_key"))
        statistics = ("sum", "mean", "count")
        return named_struct(
            **{
                name: _collect_map(group_key, F.col(f"amount_{name}"))
                for name in statistics
            }
        )

    trend = F.struct("recent_growth_rate", "trend_direction", "volatility")
    return insights.agg(
        F.lit(run_time.isoformat()).alias("processing_date"),
        named_struct(**{insight: build_section(insight) for insight in INSIGHTS}).alias(
            "transaction_insights"
        ),
    ).select(
        "processing_date",
        cohort_summary.select(F.struct("*")).scalar().alias("cohort_analysis"),
        "transaction_insights",
        trends.agg(_collect_map(F.col("metric"), trend))
        .scalar()
        .alias("trend_analysis"),
        named_struct(**RUN_CONSTANTS).alias("pipeline_metadata"),
    )


def extract_summary_metrics(summary: DataFrame) -> DataFrame:
    """Flatten a summary read with ``FIGURES_SCHEMA`` into one row per metric."""
    cohorts = summary.select(
        F.lit("cohort_analysis").alias("section"),
        F.explode("cohort_analysis").alias("statistic", "number_value"),
    )
    insights = (
        summary.select(F.explode("transaction_insights").alias("item", "statistics"))
        .select("item", F.explode("statistics").alias("statistic", "groups"))
        .select(
            "item", "statistic", F.explode("groups").alias("group_key", "number_value")
        )
        .withColumn("section", F.lit("transaction_insights"))
    )
    trend_metrics = explode_rows(
        {
            "statistic": name,
            "number_value": None if name == "trend_direction" else F.col("trend")[name],
            "text_value": F.col("trend")[name] if name == "trend_direction" else None,
        }
        for name in ("recent_growth_rate", "volatility", "trend_direction")
    )
    trends = summary.select(F.explode("trend_analysis").alias("item", "trend")).select(
        F.lit("trend_analysis").alias("section"), "item", trend_metrics
    )
    return (
        cohorts.unionByName(insights, allowMissingColumns=True)
        .unionByName(trends, allowMissingColumns=True)
        .fillna("", ["item", "group_key"])
        .select(
            "section", "item", "group_key", "statistic", "number_value", "text_value"
        )
    )

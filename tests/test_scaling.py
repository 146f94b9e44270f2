"""Test physical plan properties that only matter at scale."""

import re

import pytest
from pyspark.sql import functions as F

from tallymill import queries
from tallymill.operators.lookup import Lookup
from tallymill.plans.transactions_incremental import TransactionStore
from tallymill.session import settings
from tests.support import collect_rows, transactions


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def query_plan(spark, small_dir, plan_of):
    return lambda name: plan_of(queries.discover_queries()[name](spark, small_dir))


@pytest.mark.parametrize(
    ("name", "shuffles", "columns"),
    [
        ("completeness", 1, 7),
        ("time_features", 1, 4),
        ("daily_summary", 3, 3),
        ("customer_metrics", 3, 5),
        ("transaction_insights", 3, 5),
        ("cohort_retention", 3, 2),
        ("forward_fill", 2, 4),
        ("summary_json_scan", 0, 2),
        ("exclusive_titles", 1, 5),
        ("newest_multi_platform", 1, 4),
        ("platform_overlap", 2, 1),
    ],
)
def test_shuffle_count_and_column_pruning(query_plan, name, shuffles, columns):
    plan = query_plan(name)
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert {schema.count(":") for schema in re.findall(r"ReadSchema: (.*)", plan)} == {
        columns
    }
    assert not re.search("Cartesian|NestedLoop|EvalPython", plan)


@pytest.mark.parametrize("name", ["outliers_iqr", "outliers_sigma_clip"])
def test_outlier_filters_are_pushed_down(query_plan, name):
    assert re.search(
        r"PushedFilters: .*GreaterThan\(transaction_amount", query_plan(name)
    )


def test_incremental_batch_prunes_unaffected_month_partitions(spark, tmp_path, plan_of):
    store = TransactionStore(spark, f"{tmp_path}/store")
    store.merge(
        transactions(spark, [("a", f"2024-0{m}-01", 1.0) for m in (1, 2, 3)]), "first"
    )
    affected_df = store.in_months_of(transactions(spark, [("b", "2024-02-20", 2.0)]))
    assert re.search("PartitionFilters: .*2024-02", plan_of(affected_df))


class TestLookup:
    @pytest.fixture
    def rows(self, spark):
        key_expr = "CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id) END AS key"
        return spark.range(120_000).selectExpr("id", key_expr)

    @pytest.fixture
    def lookup(self, rows):
        return Lookup.of(rows.dropna().groupBy("key").count(), ["key"], "count")

    @pytest.mark.parametrize(
        ("limit", "shuffled"), [("10m", False), ("100kb", True), ("-1", True)]
    )
    def test_lookup_is_broadcast_within_threshold(
        self, rows, lookup, plan_of, limit, shuffled
    ):
        with settings(
            rows.sparkSession, {"spark.sql.autoBroadcastJoinThreshold": limit}
        ):
            assert ("SortMergeJoin" in plan_of(lookup.attach(rows, "id"))) == shuffled

    def test_hot_and_null_keys_do_not_skew_partitions(
        self, spark, rows, lookup, no_broadcasts
    ):
        with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
            joined_df = lookup.attach(rows, "id", how="left")
            partition_counts = collect_rows(
                joined_df.groupBy(F.spark_partition_id()).agg(F.count("*"))
            )
            lookup_value_counts = collect_rows(
                joined_df.groupBy("count").agg(F.count("*"))
            )
        assert dict(lookup_value_counts) == {40_000: 40_000, 1: 40_000, None: 40_000}
        assert max(count for _, count in partition_counts) < 120_000 / 6

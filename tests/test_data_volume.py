"""Test shuffle and storage sizes for the transaction job and its steps. All data is synthetic."""

from datetime import datetime
from pathlib import Path

import pytest

from tallymill.operators import cleaning, duplicates, quality
from tallymill.plans import transactions_daily
from tallymill.sources.tables import read_transactions
from tests.support import assert_same_rows, collect_rows

NUM_ROWS = 100_000
RUN_TIME = datetime(2025, 1, 2, 3, 4, 5)


@pytest.fixture
def extract(spark):
    """Generate rows where every 50th duplicates the previous row and every 20th has no merchant."""
    ids_df = spark.range(NUM_ROWS, numPartitions=4).selectExpr(
        "id", "id - int(id % 50 = 49) AS n"
    )
    return ids_df.selectExpr(
        "id AS row_ord",
        "printf('TXN_%08d', n) AS transaction_id",
        "printf('CUST_%06d', pmod(hash(n), 2000)) AS customer_id",
        "date_add(DATE '2024-01-01', int(n / 500)) AS transaction_date",
        "double(n * 7919 % 100003) / 100 AS transaction_amount",
        "if(n % 7 = 0, 'refund', 'purchase') AS transaction_type",
        "if(n % 20 = 0, NULL, 'Shop ' || pmod(hash(n, 1), 100)) AS merchant",
        "timestampadd(MINUTE, n, TIMESTAMP_NTZ '2024-01-01') AS created_at",
    )


@pytest.fixture
def shuffled_bytes(spark):
    """Return a function that reports the total size of shuffle files written during the test."""
    disk_manager = (
        spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
    )

    def list_shuffle_files():
        return {
            file
            for root in disk_manager.localDirsString()
            for file in Path(root).rglob("*.data")
        }

    existing_files = list_shuffle_files()
    return lambda: sum(
        file.stat().st_size for file in list_shuffle_files() - existing_files
    )


def get_stored_bytes(directory):
    return sum(file.stat().st_size for file in directory.rglob("part-*"))


@pytest.mark.parametrize(
    "step",
    [
        cleaning.fill_merchants,
        quality.table_checks,
        lambda df: cleaning.deduplicate(df, whole_rows=True),
    ],
)
def test_unaffected_rows_are_not_shuffled_in_full(extract, shuffled_bytes, step):
    result_df = step(extract.selectExpr("*", "sha2(transaction_id, 512) AS memo"))
    assert result_df.toArrow().num_rows > 0
    assert 0 < shuffled_bytes() < 45 * NUM_ROWS


@pytest.mark.parametrize(
    "key", [cleaning.TRANSACTION_KEY, ("transaction_amount",), ("merchant",)]
)
def test_deduplication_strategies_return_same_rows(spark, odd_dir, key):
    raw_df = read_transactions(spark, odd_dir)
    expected = collect_rows(cleaning.deduplicate(raw_df, key))
    assert_same_rows(cleaning.deduplicate(raw_df, key, whole_rows=True), expected)


def test_saturated_filter_does_not_change_results(extract, monkeypatch):
    monkeypatch.setattr(duplicates, "_FILTER_WORD_BITS", 5)
    unique_df, candidates_df = duplicates.split_duplicate_candidates(
        extract, cleaning.TRANSACTION_KEY
    )
    assert 0 < unique_df.count() < candidates_df.count()
    assert (
        cleaning.deduplicate(extract, whole_rows=True).count()
        == NUM_ROWS - NUM_ROWS // 50
    )
    assert quality.duplicate_rate(extract).first().duplicate_count == NUM_ROWS // 50


def test_partial_run_writes_compact_datasets(extract, tmp_path):
    stages = transactions_daily.run(
        extract, str(tmp_path), "run", RUN_TIME, last_phase="clean"
    )
    assert stages.read("raw").count() == NUM_ROWS
    assert stages.read("raw").exceptAll(extract).isEmpty()
    assert get_stored_bytes(tmp_path / "raw") < 30 * NUM_ROWS
    for name in ("extracted", "cleaned", "deduped"):
        assert get_stored_bytes(tmp_path / name) < 12 * NUM_ROWS


def test_total_output_is_smaller_than_input_as_csv(extract, tmp_path):
    extract.write.csv(f"{tmp_path}/plain")
    stages = transactions_daily.run(extract, f"{tmp_path}/job", "run", RUN_TIME)
    assert stages.read("time_features").count() == NUM_ROWS - NUM_ROWS // 50
    assert get_stored_bytes(tmp_path / "job") < get_stored_bytes(tmp_path / "plain")

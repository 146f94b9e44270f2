"""Test connected components and identity clusters against a union-find reference."""

import random
from collections import Counter
from itertools import pairwise

import pytest

from tallymill.operators.components import cluster_rows, connected_components
from tallymill.queries.catalog_loads import title_identity_clusters
from tallymill.queries.sql import TITLES_SQL
from tallymill.schemas import PLATFORMS
from tests.support import assert_same_rows, connect_duckdb, table


def compute_expected_clusters(keys_by_row):
    """Cluster rows that share a key and return ``(row, minimum row in cluster, size)`` tuples."""
    parent = {row: row for row in keys_by_row}
    first_row_by_key = {}

    def find_root(row):
        while parent[row] != row:
            row = parent[row]
        return row

    for row, keys in keys_by_row.items():
        for key in enumerate(keys):
            if key[1]:
                low, high = sorted(
                    (find_root(row), find_root(first_row_by_key.setdefault(key, row)))
                )
                parent[high] = low
    sizes = Counter(map(find_root, parent))
    return [(row, find_root(row), sizes[find_root(row)]) for row in parent]


def test_title_clusters(spark, data_dir):
    columns = "platform_rank, row_ord, title, director, cast_names, release_year"
    staged = (
        connect_duckdb(data_dir)
        .execute(f"{TITLES_SQL} SELECT {columns} FROM staged")
        .fetchall()
    )
    keys = {
        (rank, i): (
            title.lower().strip(),
            director and cast and year > 0 and (director, cast, year),
        )
        for rank, i, title, director, cast, year in staged
    }
    expected = [
        (PLATFORMS[row[0]], row[1], PLATFORMS[root[0]], root[1], size)
        for row, root, size in compute_expected_clusters(keys)
    ]
    assert_same_rows(title_identity_clusters(spark, data_dir), expected)


def test_ordered_chain_shuffled_chain_and_star_graph(spark):
    shuffled = random.Random(5).sample(range(1000, 2000), 1000)
    edges = [
        *pairwise(range(1000)),
        *pairwise(shuffled),
        *((4000, i) for i in range(2000, 4000)),
    ]
    edges_df = table(
        spark, "high bigint, low bigint", [sorted(edge, reverse=True) for edge in edges]
    )
    roots = {node: min(node // 1000, 2) * 1000 for node in range(4001)}
    assert_same_rows(
        connected_components(edges_df), [p for p in roots.items() if p[0] != p[1]]
    )


def test_query_planning_stays_fast_over_many_iterations(spark):
    edges_df = spark.range(2**17).selectExpr("id + 1 AS high", "id AS low")
    assert_same_rows(
        connected_components(edges_df).groupBy("root").count(), [(0, 2**17)]
    )


@pytest.mark.parametrize("link_keys", [["a"], ["a", "b", "c"]])
def test_clusters_match_reference_on_random_keys(spark, link_keys):
    rng = random.Random(11)
    keys = {
        i: [rng.choice((None, rng.randint(1, 500))) for _ in "abc"] for i in range(900)
    }
    df = table(
        spark, "id bigint, a int, b int, c int", [(i, *k) for i, k in keys.items()]
    )
    expected = compute_expected_clusters(
        {i: k[: len(link_keys)] for i, k in keys.items()}
    )
    assert_same_rows(cluster_rows(df, "id", link_keys), expected)

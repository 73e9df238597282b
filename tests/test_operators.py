"""Tests that compare the sliced and sharded operators with brute-force results on skewed data."""

from __future__ import annotations

from itertools import groupby, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from funnel_analytics.operators import graph, joins, ranking, slicing, timeline
from funnel_analytics.session import clone_session
from tests.builders import make_df
from tests.comparison import assert_rows, rows_of


def make_skewed_rows(seed: int, count: int) -> list[tuple[str, int, int]]:
    """Generate `(key, position, row_id)` rows, about half on one key, with many tied positions."""
    random = Random(seed)
    return [
        (random.choice("aaabcd"), random.randrange(-60, 60), n) for n in range(count)
    ]


def test_latest_per_key_and_top_n_per_group(spark):
    rows = make_skewed_rows(1, 2000)
    df = make_df(spark, "key at n", rows)
    rows_by_key = {
        key: sorted((r for r in rows if r[0] == key), reverse=True) for key in "abcd"
    }

    latest = ranking.latest_per_key(df, ["key"], ["at", "n"], rows=F.count("*"))
    assert_rows(latest, [(*group[0], len(group)) for group in rows_by_key.values()])

    top = ranking.top_n_per_group(
        df, ["key"], [F.desc("at"), F.desc("n")], 3, "place", "n"
    )
    assert_rows(
        top, [(*group[i], i + 1) for group in rows_by_key.values() for i in range(3)]
    )


@pytest.fixture(params=[1, 2, 8])
def sliced(spark, request, monkeypatch):
    """Return a session in which few, some or all of a hot key's rows become slice boundaries."""
    monkeypatch.setattr(slicing, "MIN_ROWS_PER_SLICE", 1)
    return clone_session(spark, {"spark.sql.shuffle.partitions": request.param})


def test_slices_only_hot_keys_even_with_identical_timestamps(spark):
    df = spark.range(90_000).selectExpr("if(id % 3 = 0, NULL, id) AS key", "0 AS at")
    slices = slicing.slice_hot_keys(df, ["key"], ["at"])
    assert slices.filter(F.isnull("key") != slicing.is_hot_key()).isEmpty()
    (max_slice_size,) = (
        slices.groupBy("key", "_slice").count().agg(F.max("count")).first()
    )
    assert max_slice_size < 3000


def test_as_of_join_is_independent_of_slice_boundaries(sliced):
    facts = [*make_skewed_rows(2, 60), (None, 0, 1), ("a", None, 1)]
    probes = [*make_skewed_rows(3, 120), (None, 0, 0), ("a", None, 0), ("unseen", 5, 0)]

    def aggregate_as_of(key, at):
        values = [
            n for k, t, n in facts if None not in (k, t, at) and k == key and t <= at
        ]
        return (sum(values), max(values)) if values else (None, None)

    joined = timeline.join_as_of(
        make_df(sliced, "key at probe", probes),
        make_df(sliced, "key at total most", [(*fact, fact[2]) for fact in facts]),
        ["key"],
        "at",
        {"total": F.sum, "most": F.max},
    )
    assert_rows(
        joined, [(key, at, n, *aggregate_as_of(key, at)) for key, at, n in probes]
    )


def test_with_next_row_crosses_slice_boundaries(sliced):
    rows = sorted(make_skewed_rows(4, 120))
    result = timeline.with_next_row(
        make_df(sliced, "key at n", rows), "key", ["at", "n"]
    )
    row_pairs = pairwise([*rows, ("end", 0, 0)])
    assert_rows(
        result.select("n", F.col("next.n").alias("next_n")),
        [
            (row[2], next_row[2] if next_row[0] == row[0] else None)
            for row, next_row in row_pairs
        ],
    )


@pytest.mark.parametrize("daily", [False, True])
def test_collapse_runs_merges_runs_across_slices(sliced, daily):
    random = Random(5)
    positions = sorted({row[:2] for row in make_skewed_rows(6, 200)})
    rows = [
        (key, at, random.choice(["x", "x", "x", "y", None])) for key, at in positions
    ]
    expected = []
    for key, key_rows in groupby(rows, lambda row: row[0]):
        runs = [list(run) for _, run in groupby(key_rows, lambda row: row[2])]
        ends = [run[0][1] for run in runs[1:]] + [None]
        for version, (run, end) in enumerate(zip(runs, ends), start=1):
            expected.append((key, version, run[0][2], run[0][1], end, len(run)))

    df = make_df(sliced, "key at state", rows)
    assert_rows(
        timeline.collapse_runs(df, "key", "at", ["state"], "n", daily), expected
    )


def test_connected_components_on_path_star_and_random_graphs(spark):
    random = Random(7)
    edges = [
        *pairwise(random.sample(range(200), 200)),
        *((399, leaf) for leaf in range(300, 399)),
        *((random.randrange(400, 600), random.randrange(400, 600)) for _ in range(130)),
        (700, 700),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(group)) for node, group in components.items() if node != min(group)
    ]
    assert_rows(graph.connected_components(make_df(spark, "a b", edges)), expected)


def test_find_roots_resolves_long_chains_and_excludes_cycles(spark):
    chain = [(0, None), *((node, node - 1) for node in range(1, 70))]
    branch = [(100, 40)]
    orphans = [(200, 999), (201, 200)]
    cycles = [(300, 300), (301, 302), (302, 303), (303, 301), (304, 303)]
    roots = graph.find_roots(
        make_df(spark, "node parent", chain + branch + orphans + cycles)
    )
    assert_rows(
        roots,
        [*((n, 0, n) for n in range(70)), (100, 0, 41), (200, 200, 0), (201, 200, 1)],
    )


def test_range_partitioned_join_matches_inner_join_with_duplicate_and_null_keys(spark):
    left = make_df(spark, "key at n", [*make_skewed_rows(5, 200), (None, 0, 0)])
    right = make_df(
        spark, "key value", [("a", 1), ("a", 1), ("b", None), ("z", 2), (None, 3)]
    )
    assert_rows(
        joins.range_partitioned_join(left, right, ["key"]),
        rows_of(left.join(right, "key")),
    )


def test_shards_only_hot_keys_and_preserves_join_result(spark):
    left = spark.range(24_000).selectExpr("if(id % 2 = 0, 0, id % 10) AS key", "id")
    right = make_df(
        spark, "key value", [(0, "hot"), (0, "hot again"), (1, "cold"), (2, "unused")]
    )
    salted_left, replicated_right = joins.shard_hot_keys(left, right, ["key"], "id")
    assert_rows(salted_left.filter("shard > 0").select("key").distinct(), [(0,)])
    joined = salted_left.join(replicated_right, ["key", "shard"]).drop("shard")
    assert_rows(joined, rows_of(left.join(right, "key")))

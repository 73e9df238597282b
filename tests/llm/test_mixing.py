"""Tests for source mixing against hand-computed targets and reference Pareto sampling."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from funnel_analytics.llm import mixing
from funnel_analytics.llm.frames import uniform
from funnel_analytics.llm.mixing import (
    MixConfig,
    allocate_copies,
    weight_round_robin,
    weight_by_name,
)
from tests.llm.corpora import (
    CONFLICTING_COLUMNS,
    collect_sorted_by_id,
    documents,
    edge_case_documents,
    with_conflicting_columns,
)


def make_sized_documents(spark, sizes, sources):
    return documents(spark, ["w " * size for size in sizes], source=sources)


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    docs = make_sized_documents(
        spark, [700, 100, 10, 200, 0, 0], ["B", "a", "é", None, None, "ü"]
    )
    rows = collect_sorted_by_id(
        allocate_copies(docs, MixConfig(weight_round_robin(1, 4, 3)))
    )
    # The weights are 1, 4, 3, 1 and 4. "é" is capped at 30 words, "a" at 300, and "ü" is empty.
    assert [row["target"] for row in rows] == pytest.approx([136, 300, 30, 544, 544, 0])
    assert [row["copies"] for row in rows] == [0, 3, 3, 3, 0, 0]
    assert [row["source_size"] for row in rows] == [700, 100, 10, 200, 200, 0]


@pytest.mark.parametrize("broadcast_limit", [1000, 0])
def test_samples_lowest_pareto_ranks_with_total_size_closest_to_target(
    spark, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(mixing, "MAX_BROADCAST_SOURCES", broadcast_limit)
    sizes = np.random.default_rng(0).lognormal(3, 1.2, 6000).astype(int) + 1
    sources = np.array(list("hhhhab") * 1000)
    docs = make_sized_documents(spark, sizes, sources.tolist())
    rows = collect_sorted_by_id(
        allocate_copies(
            docs, MixConfig(weight_by_name({"h": 1, "a": 0.7}), size_exponent=1)
        )
    )
    draw_rows = collect_sorted_by_id(
        docs.select("doc_id", uniform(F.lit(0), "doc_id", "text").alias("draw"))
    )
    draws = np.array([r["draw"] for r in draw_rows])
    copies = np.array([r["copies"] for r in rows])

    for source, fraction in {"h": 1 / 1.7, "a": 0.7 / 1.7}.items():
        doc_sizes = sizes[sources == source]
        u = draws[sources == source]
        full_copies, remainder = divmod(fraction * sizes.sum(), doc_sizes.sum())
        inclusion_prob = np.minimum(remainder * doc_sizes / (doc_sizes**2).sum(), 1)
        order = np.argsort(u / (1 - u) * (1 - inclusion_prob) / inclusion_prob)
        num_sampled = np.abs(np.cumsum([0, *doc_sizes[order]]) - remainder).argmin()
        assert (
            copies[sources == source][order]
            == full_copies + (np.arange(len(doc_sizes)) < num_sampled)
        ).all()
    assert not copies[sources == "b"].any()


@pytest.mark.parametrize("shared_id", [None, 7])
def test_rows_with_null_or_duplicate_ids_are_sampled_independently(spark, shared_id):
    texts = [f"{i} " * (1 + i % 2) for i in range(600)]
    docs = documents(spark, texts, doc_id=[shared_id] * 600)
    rows = collect_sorted_by_id(
        allocate_copies(docs, MixConfig(F.lit(1), budget=0.5, size_exponent=0))
    )
    size_counts = Counter(row["size"] for row in rows if row["copies"])
    assert (
        abs(size_counts[1] + 2 * size_counts[2] - 450) <= 1
        and abs(size_counts[1] - 150) < 40
    )


def test_duplicate_rows_are_sampled_only_up_to_target(spark):
    sources = ["a", None] * 500
    docs = documents(
        spark, ["three more words"] * 1000, doc_id=[1] * 1000, source=sources
    )
    docs = with_conflicting_columns(docs)
    config = MixConfig(weight_by_name({"a": 0.3133}, default=0.6867))
    rows = collect_sorted_by_id(allocate_copies(docs, config))
    allocation_counts = Counter((row["source"], row["copies"]) for row in rows)
    assert allocation_counts == {
        ("a", 0): 187,
        ("a", 1): 313,
        (None, 1): 313,
        (None, 2): 187,
    }

    mixed_df = mixing.mix_sources(docs.repartition(7), config)
    rows = collect_sorted_by_id(mixed_df)
    assert mixed_df.columns == [*docs.columns, "_copy"]
    assert Counter(row["source"] for row in rows) == {"a": 313, None: 687}
    assert all(row[name] == name for row in rows for name in CONFLICTING_COLUMNS)


def test_mix_upsamples_rows_and_preserves_columns(spark):
    docs = edge_case_documents(spark)
    mixed_df = mixing.mix_sources(docs, MixConfig(F.lit(1), budget=2))
    rows = collect_sorted_by_id(mixed_df)
    assert mixed_df.columns == [*docs.columns, "_copy"]
    assert Counter(row["doc_id"] for row in rows) == {
        3: 2,
        4: 2,
        5: 2,
        6: 2,
        7: 2,
        8: 4,
        None: 2,
    }
    assert {row["_copy"] for row in rows} == {1, 2}
    assert all(rows[0][name] == name for name in CONFLICTING_COLUMNS)
    assert "Python" not in mixed_df._jdf.queryExecution().executedPlan().toString()


def test_empty_input_returns_empty_allocation(spark):
    assert (
        collect_sorted_by_id(
            allocate_copies(documents(spark, []), MixConfig(weight_round_robin(1, 2)))
        )
        == []
    )

"""Tests for the operators against brute-force results, using tiny block sizes and limits to exercise every boundary."""

from __future__ import annotations

import random
import statistics
from collections import Counter
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, lag, lit, struct

from tests.support import assert_same_rows, at, collect_rows
from tickmood.operators.gram import compute_gram_matrix, collect_sparse_vector
from tickmood.operators.graphs import bipartite_pagerank, connected_components
from tickmood.operators.keyed import deduplicate_keep_null_keys, upsert_rows
from tickmood.operators.matching import with_matches
from tickmood.operators.numbering import write_with_row_numbers
from tickmood.operators.quantiles import exact_median
from tickmood.operators.series import (
    MAX,
    MIN,
    SUM,
    merge_spans,
    with_preceding_aggregates,
    with_previous_row,
)
from tickmood.operators.timejoins import aggregate_next_minute, with_latest_tick
from tickmood.schemas import DOUBLE, TIMESTAMP_NTZ, LONG, STRING, build_schema
from tickmood.session import overridden
from tickmood.sources.scratch import create_small_df

SERIES_SCHEMA = build_schema(key=STRING, position=LONG, value=LONG)


@pytest.fixture
def chance() -> random.Random:
    return random.Random(3)


@pytest.fixture
def points(chance) -> list[tuple]:
    return [
        (key, position, chance.choice([None, *range(9)]))
        for key, count in (("hot", 150), ("sparse", 9), ("single", 1), (None, 20))
        for position in chance.sample(range(-150, 150), count)
    ]


def test_blocked_windows_match_native_window_functions(spark, points):
    df = create_small_df(spark, points, SERIES_SCHEMA)
    key_window = Window.partitionBy("key").orderBy("position")
    lagged_df = with_previous_row(
        df, ["key"], F.col("position"), [4, 40], ["position", "value"]
    )
    assert_same_rows(
        lagged_df,
        df.withColumn("previous", lag(struct("position", "value")).over(key_window)),
    )

    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    aggregated_df = with_preceding_aggregates(
        df,
        ["key"],
        F.col("position"),
        [4, 40],
        {"sum": (SUM, "value"), "min": (MIN, "value")},
    )
    assert_same_rows(
        aggregated_df,
        df.select(
            "*",
            F.sum("value").over(preceding_window),
            F.min("value").over(preceding_window),
        ),
    )


@pytest.mark.parametrize("gap", [1, 3, 12])
def test_spans_merge_across_blocks(spark, points, gap):
    expected = []
    for key, position, _ in sorted(points, key=lambda point: (str(point[0]), point[1])):
        if expected and expected[-1][0] == key and position - expected[-1][2] <= gap:
            expected[-1][2:] = position, expected[-1][3] + 1
        else:
            expected.append([key, position, position, 1])
    spans_df = create_small_df(spark, points, SERIES_SCHEMA).withColumns(
        {"first": F.col("position"), "last": F.col("position")}
    )
    assert_same_rows(
        merge_spans(spans_df, ["key"], gap, width=10, folds={"count": (SUM, lit(1))}),
        expected,
    )


@pytest.mark.parametrize(
    "seconds",
    [
        range(-1200, 1200, 15),
        [
            60 * minute + quarter / 4
            for minute in range(-4, 4)
            for quarter in range(-6, 6)
        ],
    ],
    ids=["spread out", "crowded into few seconds"],
)
def test_time_joins_match_brute_force_search(spark, chance, seconds):
    def sample_events(count: int) -> list[tuple]:
        return [
            (ticker, at(seconds=second))
            for ticker in "AB"
            for second in chance.sample(seconds, count)
        ]

    ticks = [(*event, chance.random()) for event in sample_events(25)]
    events = [*sample_events(90), ("C", at())]
    ticks_df = create_small_df(
        spark, ticks, build_schema(ticker=STRING, timestamp=TIMESTAMP_NTZ, price=DOUBLE)
    )
    events_df = create_small_df(
        spark, events, build_schema(ticker=STRING, timestamp=TIMESTAMP_NTZ)
    )
    expected_latest, expected_next_minute = [], []
    for ticker, event_time in events:
        price_history = [
            (tick_time, price)
            for tick_ticker, tick_time, price in ticks
            if tick_ticker == ticker
        ]
        recent_ticks = [
            tick
            for tick in price_history
            if event_time - timedelta(minutes=2) <= tick[0] <= event_time
        ]
        expected_latest.append(
            (ticker, event_time, *max(recent_ticks, default=(None, None)))
        )
        prices = [
            price
            for tick_time, price in price_history
            if event_time <= tick_time < event_time + timedelta(minutes=1)
        ]
        expected_next_minute.append(
            (ticker, event_time, len(prices) or None, max(prices, default=None))
        )

    assert_same_rows(
        with_latest_tick(events_df, ticks_df, "price", within_minutes=2),
        expected_latest,
    )
    assert_same_rows(
        aggregate_next_minute(
            events_df, ticks_df, {"n": (SUM, lit(1)), "high": (MAX, "price")}
        ),
        expected_next_minute,
    )


def test_median_is_exact_with_low_sketch_accuracy(spark, chance):
    groups = {
        "even": [chance.random() for _ in range(2000)],
        "odd": [chance.expovariate(1) for _ in range(777)],
        "split": [0.0] * 300 + [9.0] * 300,
        **{
            f"few{count}": [chance.random() for _ in range(count)]
            for count in range(1, 12)
        },
    }
    rows = [(key, value) for key, group in groups.items() for value in [*group, None]]
    df = create_small_df(
        spark, rows, build_schema(key=STRING, value=DOUBLE)
    ).repartition(5)
    expected = [(key, statistics.median(group)) for key, group in groups.items()]
    assert_same_rows(
        exact_median(df, ["key"], "value", "median", accuracy=50), expected
    )


def test_row_numbers_are_contiguous_across_files(spark):
    with overridden(spark, {"spark.sql.files.maxRecordsPerFile": "40"}):
        numbered_df, row_count = write_with_row_numbers(
            spark.range(500).repartition(3), [desc("id")], "place"
        )
    assert row_count == 500 and len(numbered_df.inputFiles()) > 10
    assert_same_rows(numbered_df, [(500 - value, value) for value in range(500)])


def test_null_keys_match_only_when_null_safe(spark):
    existing_df = create_small_df(
        spark, [("a", 1, 10), ("b", 1, 20), (None, 1, 30)], SERIES_SCHEMA
    )
    updates_df = create_small_df(
        spark, [("a", 2, None), ("c", 2, 40), (None, 2, 50)], SERIES_SCHEMA
    )
    merged_rows = [("a", 2, None), ("b", 1, 20), ("c", 2, 40), (None, 2, 50)]
    assert_same_rows(
        upsert_rows(existing_df, updates_df, ["key"], null_safe=True), merged_rows
    )
    assert_same_rows(
        upsert_rows(existing_df, updates_df, ["key"]), [*merged_rows, (None, 1, 30)]
    )
    assert_same_rows(
        deduplicate_keep_null_keys(updates_df.union(existing_df), ["key"], "position"),
        [*merged_rows, (None, 1, 30)],
    )


@pytest.mark.parametrize("terms_per_scan", [100, 2])
def test_matches_terms_with_single_or_multiple_scans(spark, chance, terms_per_scan):
    terms = [("ab", "x"), ("ab", "y"), ("aba b", "z"), ("é🚀", "x"), ("b.b", "w")]
    texts = [
        "",
        "ab",
        "ab",
        *("".join(chance.choices("aab .é🚀", k=12)) for _ in range(200)),
    ]
    matches_df = with_matches(
        create_small_df(spark, zip(texts), build_schema(text=STRING)),
        F.col("text"),
        create_small_df(spark, terms, build_schema(term=STRING, label=STRING)),
        "labels",
        terms_per_scan,
    )
    assert_same_rows(
        matches_df,
        [
            (text, sorted({label for term, label in terms if term in text}))
            for text in texts
        ],
    )


def test_gram_matrix_accumulates_across_blocks(spark, chance):
    dense = np.array(
        [
            [chance.choice([0, chance.uniform(1, 2)]) for _ in range(7)]
            for _ in range(60)
        ]
    )
    entries = [
        (int(row), f"n{col}", dense[row, col]) for row, col in zip(*np.nonzero(dense))
    ]
    entries_df = create_small_df(
        spark, entries, build_schema(row=LONG, name=STRING, value=DOUBLE)
    )
    gram_df = compute_gram_matrix(
        entries_df.groupBy("row").agg(collect_sparse_vector("name", "value")),
        F.col("row"),
        cells=20,
    )
    expected = dense.T @ np.diag(range(60)) @ dense
    assert_same_rows(
        gram_df,
        [(f"n{i}", f"n{j}", expected[i, j]) for i in range(7) for j in range(i, 7)],
    )


def test_connected_components_of_chain_star_and_pair(spark, chance):
    chain = [f"c{i:02d}" for i in chance.sample(range(40), 40)]
    edges = [
        *zip(chain, chain[1:]),
        *(("star", f"s{n:02d}") for n in range(30)),
        ("q", "p"),
        ("p", "q"),
        ("z", "z"),
    ]
    component_rows = collect_rows(
        connected_components(
            create_small_df(spark, edges, build_schema(a=STRING, b=STRING))
        )
    )
    assert Counter(row[1:] for row in component_rows) == {
        ("c00", 40): 40,
        ("s00", 31): 31,
        ("p", 2): 2,
    }


def test_pagerank_matches_closed_form_solution(spark, chance):
    edges = [
        (leaf, hub, chance.uniform(1, 9))
        for leaf in range(5, 25)
        for hub in {0, chance.randrange(4)}
    ] + [(25, 4, 1.0)]
    weights = np.zeros((26, 26))
    for leaf, hub, weight in edges:
        weights[leaf, hub] = weights[hub, leaf] = weight
    expected_ranks = np.linalg.solve(
        np.eye(26) - 0.85 * weights / weights.sum(axis=0), np.full(26, 0.15 / 26)
    )
    leaf_ranks_df, hub_ranks_df = bipartite_pagerank(
        create_small_df(spark, edges, build_schema(leaf=LONG, hub=LONG, weight=DOUBLE)),
        0.85,
        1e-4,
    )
    assert dict(collect_rows(leaf_ranks_df.union(hub_ranks_df))) == pytest.approx(
        dict(enumerate(expected_ranks)), rel=1e-4
    )

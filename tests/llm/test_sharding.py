from __future__ import annotations

import zlib
from collections import defaultdict
from itertools import pairwise

import pytest
from pyspark.sql.functions import array, col, exp, format_string, lit, shiftright

from tests.llm.samples import documents, rows_with_edge_cases, random_text, write_corpus
from tests.support import assert_same_rows, collect_rows
from tickmood.llm import sharding


@pytest.mark.parametrize("count, bits", [(1, 4), (2, 4), (3, 3), (4, 2), (5, 2)])
def test_hilbert_curve_visits_every_cell_once_in_unit_steps(spark, count, bits):
    coordinates = [shiftright("id", axis * bits) % (1 << bits) for axis in range(count)]
    path = sorted(
        collect_rows(
            spark.range(1 << count * bits).select(
                sharding.hilbert_index(coordinates, bits), array(*coordinates)
            )
        )
    )
    assert [index for index, _ in path] == list(range(len(path)))
    assert all(
        sum(abs(x - y) for x, y in zip(a, b)) == 1 for (_, a), (_, b) in pairwise(path)
    )


def test_shards_are_balanced_contiguous_ranges_of_hilbert_curve(spark, tmp_path):
    duplicates = [
        {"doc_id": 2000 + offset, "text": "same", "lang": "en", "source": "hot"}
        for offset in range(110)
    ]
    rows = [
        *rows_with_edge_cases(),
        *duplicates,
        {"doc_id": -1, "text": random_text(1, 100_000)},
    ]
    result = sharding.document_shards(spark, write_corpus(tmp_path, documents=rows))
    texts = {row["doc_id"]: (row["text"] or "").encode() for row in rows}
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "rows", None)
        for doc_id, text in texts.items()
    ]
    assert_same_rows(result.drop("shard", "slot", "curve_index"), expected)

    assignments = sorted(collect_rows(result.select("shard", "slot", "curve_index")))
    slots_by_shard = defaultdict(list)
    for shard, slot, _ in assignments:
        slots_by_shard[shard].append(slot)
    assert list(slots_by_shard) == list(range(16)) and all(
        slots in (list(range(20)), list(range(21))) for slots in slots_by_shard.values()
    )
    assert all(a[2] <= b[2] for a, b in pairwise(assignments))


def test_filter_on_either_dimension_skips_most_shards(spark, tmp_path):
    skewed_col = exp(col("id") % 64 / 4)
    df = spark.range(4096).select(
        "id",
        skewed_col.alias("x"),
        format_string("s%02d", shiftright("id", 6)).alias("y"),
    )
    sharding.write_shards(
        sharding.assign_hilbert_shards(df, ["x", "y"], ["id"]), str(tmp_path / "shards")
    )
    stored_df = spark.read.parquet(str(tmp_path / "shards"))
    assert_same_rows(stored_df.select(df.columns), df)
    shard_stats = sharding.compute_shard_stats(
        stored_df, {"x": "x", "y": "y"}
    ).collect()
    assert sum(stats.min_x <= 2.0 <= stats.max_x for stats in shard_stats) == 4
    assert sum(stats.min_y <= "s40" <= stats.max_y for stats in shard_stats) == 4


def test_small_edge_case_input_preserves_columns_and_gets_one_shard_per_row(spark):
    docs = documents(spark, [(1, "a"), (1, "a"), (None, None)]).withColumn(
        "lang", lit(None).cast("string")
    )
    sharded_df = sharding.assign_hilbert_shards(docs, ["lang", "source", "n_chars"])
    assert_same_rows(
        sharded_df.drop("shard", "slot", "curve_index"), docs.drop("shard", "slot")
    )
    assert_same_rows(sharded_df.select("shard", "slot"), [(0, 0), (5, 0), (10, 0)])

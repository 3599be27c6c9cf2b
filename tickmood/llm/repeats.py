"""Exact substring deduplication: remove passages found in an earlier document, using a distributed suffix sort.

Sampled splitters range-partition the suffixes into buckets of roughly equal size. Each bucket is
sorted in one task by multikey quicksort, which makes equal strings adjacent. A splitter may fall
inside a run of suffixes with a common prefix, which spreads a very frequent passage over many
tasks; the runs at either end of each bucket are then compared across bucket boundaries.

Two measures keep task size independent of corpus size. The number of splitters is capped, and oversized
ranges are subdivided. With a very large number of buckets, records are also shuffled in two stages, so
that each task still has many records per destination.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    least,
    lit,
    pmod,
    sha2,
    struct,
    xxhash64,
)

from tickmood.functions.columns import floor_div, all_not_null
from tickmood.llm.arrays import find_runs
from tickmood.llm.corpus import (
    choose_num_partitions,
    read_documents,
    eager_shuffle_cleanup,
    utf8_bytes,
)
from tickmood.llm.spans import covered, replace_spans, merged, empty_spans
from tickmood.llm.suffixes import (
    DocumentSpans,
    SuffixRecords,
    WindowMatcher,
    extract_anchors,
    concat_suffix_records,
)
from tickmood.llm.texts import iter_text_blocks
from tickmood.operators.joins import join_salted
from tickmood.sources.scratch import ScratchDirectory, materialize

REPEAT_BYTES = 50
BUCKET_RECORDS = 200_000
# Caps the sample collected to the driver and the splitters sent to the executors.
MOST_RANGES = 1 << 19
# Maximum number of buckets for a single-stage shuffle.
MOST_DIRECT_BUCKETS = 1 << 14
# Maximum number of shuffle partitions. Above this, a task sorts several buckets sequentially.
MOST_TASKS = 1 << 19

_SAMPLES_PER_RANGE = 24
_RECORDS_PER_DEAL = 400_000
_DEALT = "bucket long, strings binary, places binary"


class _RangePartitioner(NamedTuple):
    """Partitions records by sorted splitters, subdividing each range into ``per_range`` buckets."""

    splitters: np.ndarray
    per_range: int

    @property
    def size(self) -> int:
        return (len(self.splitters) + 1) * self.per_range

    def of(self, windows: WindowMatcher, records: SuffixRecords) -> np.ndarray:
        """Return each record's bucket id. Records with the same anchor share a bucket, unless a splitter has that anchor.

        Such an anchor sorts first or last in every bucket that contains it, so it is compared across buckets.
        """
        keys = windows.sort_keys(records)
        range_ids = np.searchsorted(self.splitters, keys)
        if self.per_range == 1:
            return range_ids
        bounds = self.splitters.take(np.stack([range_ids - 1, range_ids]), mode="clip")
        hashes = windows.lots(
            records,
            scattered=(extract_anchors(bounds) == extract_anchors(keys)).any(axis=0),
        )
        return range_ids * self.per_range + hashes % self.per_range


def find_repeated_spans(
    docs: DataFrame, length: int = REPEAT_BYTES, bucket_records: int = BUCKET_RECORDS
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, the maximal runs of repeated UTF-8 bytes, for documents that have any.

    A byte is repeated if it lies in a substring of ``length`` bytes that also occurs in a document with a smaller id.
    """
    spark = docs.sparkSession
    windows = WindowMatcher(length)
    texts_df = docs.filter(all_not_null("doc_id")).select(
        col("doc_id").cast("long"), utf8_bytes("text").alias("text")
    )
    buckets = _plan_buckets(texts_df, windows, bucket_records)
    matches_df = (
        _repartition_evenly(
            _bucket_records(texts_df, windows, buckets), col("bucket"), buckets
        )
        .groupBy("task", "bucket")
        .applyInArrow(
            lambda bucket: _search_bucket(bucket, windows),
            "doc_id long, start int, end int, string binary",
        )
    )
    with ScratchDirectory(spark) as scratch:
        with eager_shuffle_cleanup(spark):
            matches_df = scratch.keep(matches_df)
        repeats_df = matches_df.filter(col("string").isNull()).unionByName(
            _find_cross_bucket_repeats(matches_df.filter(all_not_null("string")))
        )
        spans = merged(collect_list("start"), collect_list("end"))
        return materialize(
            repeats_df.repartition("doc_id").groupBy("doc_id").agg(spans.alias("spans"))
        )


def remove_repeats(
    docs: DataFrame, length: int = REPEAT_BYTES, bucket_records: int = BUCKET_RECORDS
) -> DataFrame:
    """Return ``doc_id``, the repeated ``spans`` and the remaining bytes (``kept``) for each ``(doc_id, text)`` row.

    Repeats are detected on the original input, so the document with the smallest id keeps all its
    occurrences. A span may split a multi-byte character, which is why ``kept`` is binary. Null text is treated
    as empty, and text shorter than ``length`` is unchanged. A row with a null id is unchanged and does not affect
    other rows. Rows with the same id count as copies of one document and are all returned. Other columns are ignored.
    """
    texts_df = docs.select("doc_id", "text")
    with_spans_df = texts_df.join(
        find_repeated_spans(texts_df, length, bucket_records), "doc_id", "left"
    )
    with_spans_df = with_spans_df.withColumn("spans", coalesce("spans", empty_spans()))
    return with_spans_df.select(
        "doc_id", "spans", replace_spans(utf8_bytes("text"), col("spans")).alias("kept")
    )


def _generate_records(
    windows: WindowMatcher, batches: Iterable[pa.RecordBatch]
) -> Iterator[SuffixRecords]:
    for batch in batches:
        yield from windows.records(
            zip(
                batch["doc_id"].to_pylist(),
                chain.from_iterable(iter_text_blocks(batch["text"])),
            )
        )


def _unpack_records(
    windows: WindowMatcher, batches: Iterable[pa.RecordBatch | pa.Table]
) -> Iterator[SuffixRecords]:
    for batch in batches:
        yield from map(
            windows.unpack, batch["strings"].to_pylist(), batch["places"].to_pylist()
        )


def _plan_buckets(
    texts_df: DataFrame, windows: WindowMatcher, bucket_records: int
) -> _RangePartitioner:
    """Choose evenly spaced splitters from a sorted sample of the records. They affect only load balance, not results."""

    def choose_num_buckets(num_records: int) -> int:
        return choose_num_partitions(texts_df.sparkSession, num_records, bucket_records)

    estimated_records = int(
        (texts_df.agg(F.sum(F.length("text"))).first()[0] or 0)
        / windows.bytes_per_record
    )
    one_in = max(
        1,
        estimated_records
        // (
            min(choose_num_buckets(estimated_records), MOST_RANGES) * _SAMPLES_PER_RANGE
        ),
    )
    sample_table = texts_df.mapInArrow(
        partial(_sample_keys, windows, one_in), "key binary"
    ).toArrow()
    sample = np.sort(np.array(sample_table["key"].to_pylist(), bytes))
    if not len(sample):
        return _RangePartitioner(sample, 1)
    # Highly repetitive text produces more records than estimated, so re-estimate from the sample size.
    num_buckets = choose_num_buckets(len(sample) * one_in)
    per_range = math.ceil(num_buckets / MOST_RANGES)
    num_ranges = math.ceil(num_buckets / per_range)
    return _RangePartitioner(
        sample[np.arange(1, num_ranges) * len(sample) // num_ranges], per_range
    )


def _sample_keys(
    windows: WindowMatcher, one_in: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    keys = []
    for records in _generate_records(windows, batches):
        rng = np.random.default_rng(records.places[:1].view(np.uint8))
        sampled_indices = np.flatnonzero(rng.random(len(records.places)) * one_in < 1)
        keys += windows.sort_keys(records.take(sampled_indices)).tolist()
    yield pa.record_batch({"key": pa.array(keys, pa.binary())})


def _bucket_records(
    texts_df: DataFrame, windows: WindowMatcher, buckets: _RangePartitioner
) -> DataFrame:
    """Return all suffix records, packed into compressed rows that each belong to one ``bucket``."""
    stride = 1 if buckets.size <= MOST_DIRECT_BUCKETS else math.isqrt(buckets.size)
    packed_df = texts_df.mapInArrow(
        lambda batches: _pack_by_bucket(
            windows, buckets, stride, _generate_records(windows, batches)
        ),
        _DEALT,
    )
    if stride == 1:
        return packed_df
    first_bucket = col("bucket") * stride
    intermediate_bucket = first_bucket + pmod(
        xxhash64("places"), least(lit(stride), buckets.size - first_bucket)
    )
    shuffled_df = _repartition_evenly(packed_df, intermediate_bucket, buckets)
    return shuffled_df.mapInArrow(
        lambda batches: _pack_by_bucket(
            windows, buckets, 1, _unpack_records(windows, batches)
        ),
        _DEALT,
    )


def _repartition_evenly(
    rows: DataFrame, bucket: Column, buckets: _RangePartitioner
) -> DataFrame:
    """Assign each ``task`` an equal range of consecutive buckets. Hash partitioning would cause heavy skew."""
    num_tasks = min(buckets.size, MOST_TASKS)
    return rows.withColumn(
        "task", floor_div(bucket * num_tasks, buckets.size).cast("int")
    ).repartitionById(num_tasks, "task")


def _pack_by_bucket(
    windows: WindowMatcher,
    partitioner: _RangePartitioner,
    stride: int,
    chunks: Iterable[SuffixRecords],
) -> Iterator[pa.RecordBatch]:
    """Buffer the records and flush them as one compressed row per ``stride`` consecutive buckets."""

    def flush(buffered_chunks: list[SuffixRecords]) -> pa.RecordBatch:
        records = concat_suffix_records(buffered_chunks)
        buffered_chunks.clear()
        bucket_ids = partitioner.of(windows, records) // stride
        order = np.argsort(
            bucket_ids.astype(np.min_scalar_type(partitioner.size)), kind="stable"
        )
        starts, _ = find_runs(bucket_ids[order])
        strings, positions = zip(
            *(
                windows.pack(records.take(indices))
                for indices in np.split(order, starts[1:])
            )
        )
        return pa.record_batch(
            {
                "bucket": bucket_ids[order[starts]],
                "strings": strings,
                "places": positions,
            }
        )

    buffer, num_buffered = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        num_buffered += len(chunk.places)
        if num_buffered >= _RECORDS_PER_DEAL:
            yield flush(buffer)
            num_buffered = 0
    if buffer:
        yield flush(buffer)


def _search_bucket(bucket: pa.Table, windows: WindowMatcher) -> pa.Table:
    def to_table(spans: DocumentSpans) -> pa.Table:
        if spans.strings is None:
            strings = pa.nulls(len(spans.doc_ids), pa.binary())
        else:
            strings = pa.array(list(map(bytes, spans.strings)), pa.binary())
        starts = spans.starts.astype(np.int32)
        ends = spans.ends.astype(np.int32)
        return pa.table(
            {
                "doc_id": spans.doc_ids.copy(),
                "start": starts,
                "end": ends,
                "string": strings,
            }
        )

    records = concat_suffix_records(_unpack_records(windows, [bucket]))
    return pa.concat_tables(map(to_table, windows.repeats(records))).combine_chunks()


def _find_cross_bucket_repeats(windows: DataFrame) -> DataFrame:
    """Filter each bucket's earliest windows to those that also occur in another bucket with a smaller ``doc_id``."""
    earliest_df = windows.groupBy("string").agg(F.min("doc_id").alias("earliest"))
    joined_df = join_salted(windows, earliest_df, ["string"], struct("doc_id", "start"))
    return joined_df.filter(col("doc_id") > col("earliest")).drop("earliest")


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document counts of removed bytes and spans, and a SHA-256 digest of the remaining text."""
    return (
        remove_repeats(read_documents(spark, data_dir))
        .withColumn("n_removed", covered(col("spans")))
        .select(
            "doc_id",
            (F.length("kept") + col("n_removed")).alias("n_bytes"),
            "n_removed",
            F.size("spans").cast("long").alias("n_spans"),
            sha2("kept", 256).alias("kept_sha256"),
        )
    )

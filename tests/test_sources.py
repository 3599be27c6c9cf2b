"""Tests for the export readers, the Kafka broker and the shared directory."""

from __future__ import annotations

import csv
import json
import random
from datetime import UTC
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import TimestampType

from tests.support import assert_same_rows, at, make_df, collect_rows
from tickmood.schemas import BINARY, INT, LONG, MESSAGE_SCHEMA, STRING, build_schema
from tickmood.session import overridden
from tickmood.sources.broker import KafkaBroker, from_kafka_records, to_kafka_records
from tickmood.sources.exports import (
    BASE_POST_COLUMNS,
    MAX_UNSPLIT_FILE_BYTES,
    MissingColumns,
    read_asset_catalog,
    read_post_export_without_ids,
    read_post_export,
)
from tickmood.sources.files import HadoopPath
from tickmood.sources.scratch import ScratchDirectory, get_shared_dir


@pytest.mark.parametrize("whole_file_bytes", [MAX_UNSPLIT_FILE_BYTES, 0])
@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_csv_reader_resolves_columns_by_name_and_preserves_text(
    spark, tmp_path, line_end, whole_file_bytes
):
    texts = [
        'a, "b"\\',
        "line\nbreak",
        "two\r\nlines\r",
        "  padded  ",
        "株価 🚀" * 9000,
        '"',
        "#hash",
        "\\N",
    ]
    with open(tmp_path / "export.csv", "w", newline="", encoding="utf-8") as file:
        writer = csv.writer(file, lineterminator=line_end)
        writer.writerow(["flair", "selftext", "score", "record_id"])
        writer.writerows(
            ["x\ny", text, "many", record_id] for record_id, text in enumerate(texts)
        )
        writer.writerow(["", "", -3, 99])
    posts_df = read_post_export(
        spark, str(tmp_path), ["record_id", "selftext", "score"], whole_file_bytes
    )
    assert posts_df.dtypes == [
        ("record_id", "bigint"),
        ("selftext", "string"),
        ("score", "int"),
    ]
    assert_same_rows(
        posts_df,
        [
            *((record_id, text, None) for record_id, text in enumerate(texts)),
            (99, None, -3),
        ],
    )
    with pytest.raises(MissingColumns, match="author"):
        read_post_export(spark, str(tmp_path))


def test_large_csv_files_split_on_record_boundaries_and_preserve_order(spark, tmp_path):
    rng = random.Random(0)
    fragments = ['"', '""', ",", "\n", "\r\n", "word", "é🚀", '",1\n2,"']
    texts = ["".join(rng.choices(fragments, k=rng.randint(1, 40))) for _ in range(120)]
    texts[7], texts[70] = "lines that fill whole splits\n" * 90, "one long line " * 150
    posts = [(f"p{i}", "a", None, text, i, None, 0.5) for i, text in enumerate(texts)]
    for filename, rows in (("a.csv", posts[:60]), ("b.csv", posts[60:])):
        with open(tmp_path / filename, "w", newline="", encoding="utf-8") as file:
            csv.writer(file).writerows([BASE_POST_COLUMNS, *rows[:9], [], *rows[9:]])
    small_partition_conf = {
        "spark.sql.files.maxPartitionBytes": "500",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with overridden(spark, small_partition_conf):
        posts_df = read_post_export_without_ids(
            spark, str(tmp_path), whole_file_bytes=500
        )
        assert collect_rows(posts_df.orderBy("record_id").drop("record_id")) == posts
        assert posts_df.select(spark_partition_id()).distinct().count() > 2


def test_whole_file_and_split_csv_readers_cast_values_identically(spark, tmp_path):
    records = [
        '"7",1e-1,2025-03-11 00:00:00.5',
        " 7,NaN,2025-03-11T01:00:00",
        "1.0,x,y",
        "3",
    ]
    lines = ["score,upvote_ratio,created_at", *records]
    (tmp_path / "export.csv").write_text("\n".join(lines))
    whole_file_df, split_df = (
        read_post_export(spark, str(tmp_path), lines[0].split(","), size)
        for size in (1000, 0)
    )
    assert (
        whole_file_df.count() == split_df.count() == 4
        and whole_file_df.exceptAll(split_df).isEmpty()
    )


# The malformed inputs are synthetic.
@pytest.mark.parametrize(
    "content, complaint",
    [
        ('id,title\na,5" disk\nb,3" disk\n', "quote out of place"),
        ("title,id\n", "another header"),
    ],
)
def test_split_csv_reader_rejects_malformed_files(spark, tmp_path, content, complaint):
    (tmp_path / "a.csv").write_text("id,title\n" + "sound,record\n" * 9)
    (tmp_path / "b.csv").write_text(content)
    with pytest.raises(Exception, match=complaint):
        read_post_export(
            spark, str(tmp_path), ["id", "title"], whole_file_bytes=0
        ).collect()


def test_asset_catalog_is_read_from_single_json_document(spark, tmp_path):
    document = {
        "version": 2,
        "assets": [
            {"ticker": "A", "search_keywords": ["é", "b"], "isin": "?"},
            {"ticker": "B"},
        ],
    }
    (tmp_path / "whole.json").write_text(json.dumps(document, indent=2))
    expected = [("A", None, ["é", "b"], None, None), ("B", None, [], None, None)]
    assert_same_rows(read_asset_catalog(spark, str(tmp_path / "whole.json")), expected)

    # Simulate a truncated file.
    (tmp_path / "cut.json").write_text(json.dumps(document)[:-9])
    with pytest.raises(Exception, match="cut.json"):
        read_asset_catalog(spark, str(tmp_path / "cut.json")).collect()


def test_kafka_options_inline_pem_contents(spark, tmp_path):
    # The host and file contents are dummy values, not real credentials.
    pem_paths = []
    for name in ("authority", "certificate", "key"):
        (tmp_path / name).write_text(f"made-up {name}")
        pem_paths.append(str(tmp_path / name))
    assert KafkaBroker(spark, "broker.example:9093", *pem_paths).options() == {
        "kafka.bootstrap.servers": "broker.example:9093",
        "kafka.security.protocol": "SSL",
        "kafka.ssl.truststore.type": "PEM",
        "kafka.ssl.truststore.certificates": "made-up authority",
        "kafka.ssl.keystore.type": "PEM",
        "kafka.ssl.keystore.certificate.chain": "made-up certificate",
        "kafka.ssl.keystore.key": "made-up key",
    }
    assert KafkaBroker(spark, "broker.example:9092").options() == {
        "kafka.bootstrap.servers": "broker.example:9092"
    }
    with pytest.raises(ValueError, match="together"):
        KafkaBroker(spark, "broker.example:9093", *pem_paths[:2]).options()


def test_kafka_arrival_ids_are_unique_and_follow_offset_order(spark):
    schema = build_schema(
        key=BINARY,
        value=BINARY,
        topic=STRING,
        partition=INT,
        offset=LONG,
        timestamp=TimestampType(),
    )
    records = [
        {
            "topic": "market",
            "partition": partition,
            "offset": offset,
            "timestamp": at().replace(tzinfo=UTC),
        }
        for offset in (0, 1, 2**40)
        for partition in (0, 999)
    ]
    messages_df = from_kafka_records(make_df(spark, records, schema))
    assert messages_df.schema.simpleString() == MESSAGE_SCHEMA.simpleString()
    arrival_ids, timestamps = zip(
        *collect_rows(messages_df.select("arrival_id", "timestamp"))
    )
    assert list(arrival_ids) == sorted(set(arrival_ids)) and set(timestamps) == {at()}


def test_event_versions_are_sent_to_kafka_in_order_from_one_partition(spark):
    equivalent_timestamps = ["2025-03-11T00:00:00", "2025-03-10T19:00:00-05:00"]
    messages = [
        {
            "arrival_id": i,
            "value": json.dumps(
                {"timestamp": equivalent_timestamps[i % 2], "price": i}
            ).encode(),
        }
        for i in reversed(range(20))
    ]
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        records_df = to_kafka_records(make_df(spark, messages, MESSAGE_SCHEMA))
        partition_ids, values = zip(
            *collect_rows(records_df.select(spark_partition_id(), "value"))
        )
    assert len(set(partition_ids)) == 1 and [
        json.loads(value)["price"] for value in values
    ] == list(range(20))


def test_ticker_variants_share_kafka_key_and_same_timestamp_spans_partitions(spark):
    tickers = [f"T{i}{suffix}" for suffix in ("-USD", "") for i in range(20)]
    payloads = [
        json.dumps({"timestamp": str(at()), "ticker": ticker}).encode()
        for ticker in tickers
    ]
    messages_df = make_df(
        spark,
        (
            {"key": key.encode(), "value": value}
            for key, value in zip(tickers, payloads)
        ),
        MESSAGE_SCHEMA,
    )
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        key_partition_pairs = set(
            collect_rows(
                to_kafka_records(messages_df).select("key", spark_partition_id())
            )
        )
    assert (
        len(key_partition_pairs) == 20
        and len(set(dict(key_partition_pairs).values())) > 4
    )


def test_listing_skips_hidden_entries_and_handles_special_characters(spark, tmp_path):
    root = tmp_path / "odd, [name] {50%}"
    for name in ("a,b/one", "a,b/_note", "c/two", ".staging/three"):
        (root / name).parent.mkdir(parents=True, exist_ok=True)
        (root / name).touch()
    assert HadoopPath(spark, str(root)).names() == ["a,b", "c"]
    assert HadoopPath(spark, f"file://{root}/").names("*/*") == ["a,b/one", "c/two"]
    assert HadoopPath(spark, str(tmp_path / "missing")).names() == []


def test_scratch_dir_is_under_shared_dir_and_cleanup_preserves_siblings(spark):
    sibling = ScratchDirectory(spark)
    with ScratchDirectory(spark) as scratch:
        assert scratch.keep(spark.range(3)).count() == 3
        assert Path(scratch.path).parent == Path(get_shared_dir(spark))
    assert not HadoopPath(spark, scratch.path).exists()
    assert HadoopPath(spark, sibling.path).exists()


def test_shared_dir_must_be_configured_on_cluster():
    mock_spark = mock.Mock(
        **{
            "sparkContext.master": "yarn",
            "sparkContext.getCheckpointDir.return_value": None,
        }
    )
    mock_spark.conf.get.return_value = "hdfs:///shared"
    assert get_shared_dir(mock_spark) == "hdfs:///shared"
    mock_spark.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(mock_spark)

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from tests.llm.samples import document_rows, random_text, write_corpus
from tickmood.llm import cli

# The password is a dummy value, not a real credential.
TEXTS = [
    random_text(0, 40),
    random_text(0, 40),
    f"before {random_text(1, 12)} after",
    "password = Zq81LmnT0pXw",
    "12 34",
]


@pytest.fixture
def output(spark, tmp_path):
    corpus_dir = write_corpus(
        tmp_path,
        documents=document_rows(TEXTS),
        benchmark=[{"item_id": 1, "text": random_text(1, 12)}],
    )

    def run_command(
        command: str, value_col: str, *options: str, key_col: str = "doc_id"
    ) -> dict:
        cli.main([command, corpus_dir, str(tmp_path / command), *options])
        return {
            row[key_col]: row[value_col]
            for row in pq.read_table(tmp_path / command).to_pylist()
        }

    return run_command


def test_cleaning_commands_write_expected_texts(output):
    assert output("identify", "text") == dict(enumerate(TEXTS[:4]))
    assert set(output("deduplicate", "text")) == {0, 2, 3, 4}
    assert output("cut-repeats", "kept")[1] == b""
    assert output("decontaminate", "text")[2].split() == ["before", "after"]
    assert output("redact", "text")[3] == "password = [REDACTED]"


def test_pack_and_shard_include_all_documents_and_do_not_overwrite_output(output):
    assert sorted(sum(output("pack", "doc_ids", key_col="batch_id").values(), [])) == [
        0,
        1,
        2,
        3,
        4,
    ]
    assert sorted(
        output("shard", "shard", "--shards", "2", "--by", "n_chars").values()
    ) == [0, 0, 0, 1, 1]
    with pytest.raises(AnalysisException, match="already exists"):
        output("pack", "doc_ids")

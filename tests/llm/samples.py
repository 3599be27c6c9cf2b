"""Small synthetic corpora for the tests."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import ArrayType

from tests.support import make_arrow_table, dataset, make_df
from tickmood.schemas import FLOAT, INT, LONG, STRING, build_schema

DOCUMENTS_SCHEMA = build_schema(
    doc_id=LONG, text=STRING, lang=STRING, source=STRING, n_chars=LONG
)
TABLE_SCHEMAS = {
    "documents": DOCUMENTS_SCHEMA,
    "benchmark": build_schema(item_id=LONG, text=STRING),
    "labels": build_schema(doc_id=LONG, quality=INT, toxic=INT),
    "embeddings": build_schema(vec_id=LONG, embedding=ArrayType(FLOAT)),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two WORDS",
    "12 34 ?!",
    "ÄÖÜ straße no break   İstanbul ΣΊΣΥΦΟΣ",
    "😀 日本語のテキストです。" * 30,
    "nul\x00byte\x1cand <| |> <|endoftext|> marks  \n  indented",
    "a" * 3000,
    "\x00" * 200,
    "ab " * 500,
]

# Column names that the operators use internally.
_CONFLICTING_COLUMNS = (
    "fingerprint component_id node bucket cell spans kept start end kind rule place hits found score count word row "
    "n_tokens lot part key key_hash key_salt grade vector list shard slot size owner repository text_hash file_name "
    "row_index file_start axis tie point"
).split()


def random_text(
    seed: int, num_words: int, syllables: str = "ka lo mi ren tu sa vel dor"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def document_rows(texts: Iterable[str | None] | Mapping) -> list[dict]:
    """Build document rows with sequential ids from 0, unless the texts are given as ``(doc_id, text)`` pairs."""
    pairs = [
        text if isinstance(text, tuple) else (index, text)
        for index, text in enumerate(texts)
    ]
    return [
        {
            "doc_id": doc_id,
            "text": text,
            "lang": "en",
            "source": "web",
            "n_chars": text and len(text) or 0,
        }
        for doc_id, text in pairs
    ]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit("mine").alias(name)
            for name in _CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def documents(spark: SparkSession, texts: Iterable) -> DataFrame:
    """Build a documents DataFrame coalesced to three partitions, with extra columns that clash with internal names."""
    return with_conflicting_columns(
        make_df(spark, document_rows(texts), DOCUMENTS_SCHEMA).coalesce(3)
    )


def write_corpus(corpus_dir: Path, **tables: Iterable[Mapping]) -> str:
    """Write the given tables to a dataset directory and return its path. Omitted tables are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def read_dataset_rows(table_name: str, scale_factor: str = "sf0.001") -> list[dict]:
    return pq.read_table(f"{dataset(scale_factor)}/{table_name}.parquet").to_pylist()


def rows_with_edge_cases() -> list[dict]:
    """Return the smallest dataset's documents, followed by the edge-case texts."""
    return read_dataset_rows("documents") + document_rows(
        enumerate(EDGE_CASE_TEXTS, 1000)
    )

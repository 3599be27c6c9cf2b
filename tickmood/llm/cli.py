"""Apply a corpus operator to a dataset directory and write the result as Parquet."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tickmood.llm import (
    credentials,
    decontamination,
    fluency,
    language,
    neighbours,
    packing,
    repeats,
    sharding,
    simhash,
    toxicity,
)
from tickmood.llm.corpus import read_corpus, read_documents
from tickmood.session import build_session

SHARD_DIMENSIONS = ("lang", "source", "n_chars")


def identified(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the documents identified as one of the corpus's languages."""
    docs = read_documents(spark, data_dir)
    return language.filter_by_language(docs, language.fit_languages(docs))


def without_near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    return simhash.drop_near_duplicates(read_documents(spark, data_dir))


def without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's bytes without the passages duplicated from an earlier document."""
    return repeats.remove_repeats(read_documents(spark, data_dir))


def decontaminated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages that match benchmark items from the documents."""
    benchmark_df = read_corpus(spark, data_dir, "benchmark")
    return decontamination.remove_contamination(
        read_documents(spark, data_dir), benchmark_df
    )


def redacted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact secrets from the documents."""
    return credentials.redact_secrets(read_documents(spark, data_dir))


def batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the documents into padded batches of token ids for training."""
    docs = read_documents(spark, data_dir)
    return packing.build_padded_batches(docs, packing.pack_documents(docs))


TABLE_COMMANDS = {
    "identify": identified,
    "deduplicate": without_near_copies,
    "cut-repeats": without_repeats,
    "decontaminate": decontaminated,
    "redact": redacted,
    "pack": batches,
    "fluency": fluency.language_model_scores,
    "toxicity": toxicity.toxicity_severity,
    "neighbours": neighbours.embedding_neighbours,
}


def _build_parser() -> argparse.ArgumentParser:
    path_parser = argparse.ArgumentParser(add_help=False)
    path_parser.add_argument(
        "dataset",
        help="folder with documents.parquet and the other tables that the command reads",
    )
    path_parser.add_argument("output", help="folder that doesn't exist yet")
    parser = argparse.ArgumentParser("python -m tickmood.llm", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, job in TABLE_COMMANDS.items():
        subparsers.add_parser(name, parents=[path_parser], help=job.__doc__)
    shard_parser = subparsers.add_parser(
        "shard",
        parents=[path_parser],
        help="The documents in shards along a Hilbert curve.",
    )
    shard_parser.add_argument(
        "--by",
        nargs="+",
        default=SHARD_DIMENSIONS,
        help="the columns that readers will filter by",
    )
    shard_parser.add_argument("--shards", type=int, default=sharding.NUM_SHARDS)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session(f"corpus-{args.command}")
    if args.command == "shard":
        docs = read_corpus(spark, args.dataset, "documents")
        sharding.write_shards(
            sharding.assign_hilbert_shards(docs, args.by, shards=args.shards),
            args.output,
        )
    else:
        TABLE_COMMANDS[args.command](spark, args.dataset).write.parquet(args.output)

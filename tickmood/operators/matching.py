"""Match text against a large set of literal terms."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    concat,
    lit,
    pmod,
    sort_array,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from tickmood.sources.scratch import materialize

TERMS_PER_SCAN = 100_000


def with_matches(
    df: DataFrame,
    text: Column,
    terms_df: DataFrame,
    output_col: str,
    terms_per_scan: int = TERMS_PER_SCAN,
) -> DataFrame:
    """Add ``output_col``: the sorted, distinct ``label`` values of every ``term`` that is a substring of ``text``.

    ``text`` must not be null, and ``terms_df`` must have no null or empty terms. The terms are counted and
    hashed into shards of about ``terms_per_scan``. Each shard takes one scan and is shipped in its UDF closure.
    """
    terms_df = terms_df.select("term", "label")
    num_shards = terms_df.count() // terms_per_scan + 1
    for shard in range(num_shards):
        shard_terms = terms_df.filter(
            pmod(xxhash64("term", "label"), lit(num_shards)) == shard
        ).toArrow()
        matches = _scan(text, shard_terms, terms_df.schema["label"].dataType)
        df = (
            materialize(df).withColumn(output_col, concat(output_col, matches))
            if shard
            else df.withColumn(output_col, matches)
        )
    return df.withColumn(output_col, sort_array(array_distinct(output_col)))


def _scan(text: Column, terms: pa.Table, label_type: DataType) -> Column:
    """Return the matching labels using one Aho-Corasick pass per text, at a cost independent of the term count."""
    if not terms.num_rows:
        return array().cast(ArrayType(label_type))

    def match_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import ahocorasick

        labels = terms["label"].combine_chunks()
        automaton = ahocorasick.Automaton()
        for index, term in enumerate(terms["term"].to_pylist()):
            automaton.add_word(term, (*automaton.get(term, ()), index))
        automaton.make_automaton()
        for batch in batches:
            matches = [
                list(
                    {index for _, indices in automaton.iter(value) for index in indices}
                )
                for value in batch.to_pylist()
            ]
            match_indices = pa.array(matches, pa.list_(pa.int32()))
            yield pa.ListArray.from_arrays(
                match_indices.offsets, labels.take(match_indices.values)
            )

    # Marked non-deterministic only so that a filter on the result doesn't evaluate the UDF again.
    return arrow_udf(match_terms, ArrayType(label_type)).asNondeterministic()(text)

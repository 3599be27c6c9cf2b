"""Look up the tokens of a text column in a sentiment lexicon."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    crc32,
    from_json,
    get,
    lit,
    posexplode,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
)
from pyspark.sql.types import ArrayType, StructType

from tickmood.functions.text import tokens
from tickmood.functions.valence import (
    COMMON_PHRASES,
    SCORERS,
    Scorer,
    full_rule_score,
    plain_score,
)
from tickmood.operators.joins import join_lookup, join_salted
from tickmood.schemas import LEXICON_SCHEMA, PHRASE_SCHEMA
from tickmood.sources.files import HadoopPath
from tickmood.sources.scratch import create_small_df

MAX_INLINE_ENTRIES = 20_000


class Lexicon:
    """A sentiment lexicon (``schemas.LEXICON_SCHEMA``, one row per token) and its scoring function.

    ``full_rule_score`` also uses ``phrases`` (``schemas.PHRASE_SCHEMA``), which default to ``COMMON_PHRASES``.
    Up to ``inline_limit`` words and phrases are inlined as a query literal, so scoring needs no shuffle
    and stays in the JVM. Larger lexicons are joined to the exploded tokens instead.
    """

    def __init__(
        self,
        lexicon_df: DataFrame,
        scorer: Scorer = plain_score,
        phrases: DataFrame | None = None,
        inline_limit: int = MAX_INLINE_ENTRIES,
    ) -> None:
        self.table = self._entries = lexicon_df.select(LEXICON_SCHEMA.names)
        self.scorer, self.phrases = scorer, phrases
        if scorer is full_rule_score:
            phrases = (
                create_small_df(lexicon_df.sparkSession, COMMON_PHRASES, PHRASE_SCHEMA)
                if phrases is None
                else phrases
            )
            self._entries = self.table.join(
                _group_phrases_by_first_word(phrases), "token", "full"
            )
            inline_limit = max(0, inline_limit - phrases.count())
        head = self._entries.limit(inline_limit + 1).toArrow()
        can_inline = head.num_rows <= inline_limit
        self._look_up = (
            _build_inline_lookup(head.to_pylist(), self._entries.schema)
            if can_inline
            else None
        )

    def save(self, directory: HadoopPath) -> None:
        """Write the words, phrases and scorer name to a new directory. The scorer name is written last."""
        self.table.write.parquet((directory / "words").path)
        if self.phrases is not None:
            self.phrases.write.parquet((directory / "phrases").path)
        (directory / "scorer").write_text(
            next((name for name in SCORERS if SCORERS[name] is self.scorer), "unlisted")
        )

    @classmethod
    def load(cls, directory: HadoopPath) -> Lexicon:
        spark = directory.spark
        scorer_name = (directory / "scorer").read_text()
        phrases_path = directory / "phrases"
        if scorer_name not in SCORERS:
            raise ValueError(
                f"the lexicon at {directory.path} was used with a scorer that is not in SCORERS"
            )
        words_df = spark.read.schema(LEXICON_SCHEMA).parquet((directory / "words").path)
        return cls(
            words_df,
            SCORERS[scorer_name],
            (
                spark.read.schema(PHRASE_SCHEMA).parquet(phrases_path.path)
                if phrases_path.exists()
                else None
            ),
        )

    def with_entries(self, df: DataFrame, cleaned_text_col: str) -> DataFrame:
        """Add ``words`` (the tokens of the cleaned text) and ``entries`` (each token's lexicon row, or null)."""
        df = df.withColumn("words", tokens(cleaned_text_col))
        if self._look_up:
            return df.withColumn("entries", transform("words", self._look_up))
        # Deduplicate texts so each is looked up once. Use a hash as the join key to avoid shuffling
        # the full text once per token.
        df = df.withColumn("digest", sha2(cleaned_text_col, 256))
        tokens_df = (
            df.select("digest", "words")
            .distinct()
            .select("digest", posexplode("words").alias("pos", "token"))
        )
        entries_df = self._entries.select("token", struct("*").alias("entry"))
        ordered_entries = sort_array(collect_list(struct("pos", "entry")))["entry"]
        token_entries_df = join_salted(
            tokens_df, entries_df, ["token"], "digest", "left"
        )
        text_entries_df = token_entries_df.groupBy("digest").agg(
            ordered_entries.alias("entries")
        )
        joined_df = join_lookup(df, text_entries_df, ["digest"], "left").drop("digest")
        return joined_df.withColumn("entries", coalesce("entries", array()))

    def with_score(self, df: DataFrame, cleaned_text_col: str) -> DataFrame:
        """Add the ``sentiment_score`` of the cleaned text."""
        score = self.scorer(col(cleaned_text_col), col("words"), col("entries"))
        return self.with_entries(df, cleaned_text_col).select(
            *df.columns, score.alias("sentiment_score")
        )


def _group_phrases_by_first_word(phrases: DataFrame) -> DataFrame:
    """Collect the ``phrases`` that start with each ``token``, longest first."""
    words = split("phrase", " ")
    phrase_list = collect_list(
        struct(size(words).alias("size"), words.alias("words"), *PHRASE_SCHEMA.names)
    )
    return phrases.groupBy(words[0].alias("token")).agg(
        sort_array(phrase_list, asc=False).alias("phrases")
    )


def _build_inline_lookup(
    entries: list[dict], schema: StructType
) -> Callable[[Column], Column]:
    """Build a token lookup over an inline CRC32 hash table, since Spark searches map literals linearly."""
    buckets: list[list[dict]] = [[] for _ in range(len(entries) + 1)]
    for entry in entries:
        non_null_fields = {
            name: value for name, value in entry.items() if value is not None
        }
        buckets[zlib.crc32(entry["token"].encode()) % len(buckets)].append(
            non_null_fields
        )
    hash_table = from_json(
        lit(json.dumps(buckets, separators=(",", ":"))), ArrayType(ArrayType(schema))
    )

    def look_up(word: Column) -> Column:
        bucket = get(hash_table, (crc32(word) % len(buckets)).cast("int"))
        return get(F.filter(bucket, lambda entry: entry["token"] == word), 0)

    return look_up

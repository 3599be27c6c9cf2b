"""Secret detection that distinguishes widely copied example values from real credentials.

Regex rules extract candidates. Distinct repositories and owners are then counted per candidate hash across the
corpus: a key from a tutorial appears under many owners, a real one under a single owner. Everything is a
DataFrame expression, and no plaintext secret is stored or shuffled except as part of its source text.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_position,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_distinct,
    inline_outer,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tickmood.functions.columns import ColumnOrName, bind, column
from tickmood.llm.corpus import read_documents, temp_column_name, utf8_bytes
from tickmood.llm.spans import replace_spans, merged
from tickmood.operators.joins import join_salted
from tickmood.sources.scratch import materialize


class SecretRule(NamedTuple):
    """A detection rule: leftmost non-overlapping matches of ``pattern`` whose ``group`` meets ``least_length``.

    That capture group is the secret and must end the match. Matches of a rule that is not ``certain`` are
    reported only if they are classified as ``live``.
    """

    kind: str
    pattern: str
    group: int = 0
    least_length: int = 1
    certain: bool = False


# Three high-confidence rules that are always reported, then published token formats and long random-looking strings.
_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
RULES = (
    SecretRule("assign", _ASSIGNMENT_PATTERN, group=2, least_length=8, certain=True),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}", certain=True),
    SecretRule("hex", r"[0-9a-f]{32,}", certain=True),
    SecretRule(
        "vendor",
        r"(?<![\w-])(?:gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|sk-|AIza)[\w-]{20,}",
    ),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{10,}+\.[\w-]{10,}+\.[\w-]{10,}"),
    SecretRule("url", r"://[^\s/:@]{1,64}:([^\s/@]{8,128})(?=@)", group=1),
    SecretRule(
        "opaque",
        r"(?<![\w+/.-])(?=[A-Za-z0-9]{32,128}(?![\w+/-]))[A-Za-z]*+[0-9][A-Za-z0-9]*",
    ),
)
HIGH_CONFIDENCE_KINDS = tuple(rule.kind for rule in RULES if rule.certain)

EXAMPLE_OWNER_THRESHOLD = 3
EXAMPLE_REPOSITORY_THRESHOLD = 5
REDACTED = "[REDACTED]"

# Common placeholders used instead of a real secret.
_PLACEHOLDER_PATTERN = (
    r"(?i)example|sample|dummy|placeholder|changeme|redacted|your[_-]|xxxx|12345678"
)
_MIN_DISTINCT_CHARS = 6


def find_secrets(
    docs: DataFrame,
    repository: ColumnOrName = "doc_id",
    owner: ColumnOrName = "source",
    example_owners: int = EXAMPLE_OWNER_THRESHOLD,
    example_repositories: int = EXAMPLE_REPOSITORY_THRESHOLD,
) -> DataFrame:
    """Scan the full ``text`` of each document and return one row per secret, with a verdict.

    Columns: ``doc_id``, ``text_hash``, ``kind``; ``start`` and ``end`` of the match in code points;
    ``secret_start`` and ``secret_end`` in UTF-8 bytes; ``secret_sha256``, its ``n_repositories`` and
    ``n_owners``; and ``verdict``. The verdict is ``example`` for a placeholder or a value that reaches both
    thresholds, ``live`` for a value with varied characters and at most one owner, and ``unclear`` otherwise.

    By default each document is treated as a repository owned by its source. Null and empty texts yield no
    rows. Null owners and repositories are not counted, and a null id is treated like any other id. Rows with
    the same id and text are deduplicated. Other columns are ignored.
    """
    candidates_df = materialize(_extract_candidates(docs, repository, owner))
    repository_key = when(col("repository").isNotNull(), struct("owner", "repository"))
    counts_df = candidates_df.groupBy("secret_sha256").agg(
        count_distinct(repository_key).alias("n_repositories"),
        count_distinct("owner").alias("n_owners"),
    )
    matches_df = _with_positions(candidates_df).filter(col("long_enough"))
    is_widely_copied = (col("n_owners") >= example_owners) & (
        col("n_repositories") >= example_repositories
    )
    verdict = (
        when(is_widely_copied | col("placeholder"), "example")
        .when((col("n_owners") <= 1) & col("varied"), "live")
        .otherwise("unclear")
    )
    classified_df = join_salted(
        materialize(matches_df), counts_df, ["secret_sha256"], "doc_id"
    ).withColumn("verdict", verdict)
    first_rule = F.min("rule").over(
        Window.partitionBy("doc_id", "text_hash", "secret_start", "secret_end")
    )
    is_first_live_match = (col("verdict") == "live") & (
        col("rule") == col("first_rule")
    )
    reported_df = classified_df.withColumn("first_rule", first_rule).filter(
        col("kind").isin(*HIGH_CONFIDENCE_KINDS) | is_first_live_match
    )
    return reported_df.select(
        "doc_id",
        "text_hash",
        "kind",
        "start",
        "end",
        "secret_start",
        "secret_end",
        *counts_df.columns,
        "verdict",
    )


def _extract_candidates(
    docs: DataFrame, repository: ColumnOrName, owner: ColumnOrName
) -> DataFrame:
    """Return one row per match, with its index among the rule's matches and its distance from the previous one's end."""

    def extract_matches(rule_index: int, rule: SecretRule) -> Column:
        def build_candidate(match: Column, gap: Column, match_index: Column) -> Column:
            # Append "@" so the URL rule's lookahead still matches.
            secret = (
                regexp_extract(concat(match, lit("@")), rule.pattern, rule.group)
                if rule.group
                else match
            )
            return struct(
                lit(rule_index).alias("rule"),
                match_index.alias("place"),
                length(match).alias("length"),
                (length(gap) + length(match)).alias("step"),
                (octet_length(gap) + octet_length(match)).alias("byte_step"),
                (length(secret) >= rule.least_length).alias("long_enough"),
                secret.alias("secret"),
            )

        def build_candidates(rule_matches: Column) -> Column:
            split_text = when(size(rule_matches) > 0, split("text", rule.pattern))
            return bind(
                split_text,
                lambda gaps: transform(
                    rule_matches, lambda match, i: build_candidate(match, gaps[i], i)
                ),
            )

        return bind(regexp_extract_all("text", lit(rule.pattern), 0), build_candidates)

    texts_df = docs.select(
        "doc_id",
        "text",
        column(repository).alias("repository"),
        column(owner).alias("owner"),
    )
    # Use inline_outer so Catalyst doesn't infer a filter that would evaluate every pattern a second time.
    matches = inline_outer(
        concat(
            *(
                extract_matches(rule_index, rule)
                for rule_index, rule in enumerate(RULES)
            )
        )
    )
    texts_df = texts_df.withColumn("text_hash", xxhash64("text"))
    matches_df = texts_df.select(
        "doc_id", "text_hash", "repository", "owner", matches
    ).filter(col("rule").isNotNull())
    has_varied_chars = size(array_distinct(split("secret", ""))) >= _MIN_DISTINCT_CHARS
    feature_cols = {
        "secret_sha256": sha2("secret", 256),
        "secret_bytes": octet_length("secret"),
        "placeholder": col("secret").rlike(_PLACEHOLDER_PATTERN),
        "varied": has_varied_chars & col("secret").rlike("[0-9]|.[A-Z]"),
    }
    return matches_df.withColumns(feature_cols).drop("secret")


def _with_positions(candidates_df: DataFrame) -> DataFrame:
    """Deduplicate candidates and add their offsets, computed as running sums of the distances per text and rule."""
    running_window = Window.partitionBy("doc_id", "text_hash", "rule").orderBy("place")
    end, secret_end = (
        F.sum(step_col).over(running_window).cast("int")
        for step_col in ("step", "byte_step")
    )
    position_cols = {
        "kind": lit([rule.kind for rule in RULES])[col("rule")],
        "start": end - col("length"),
        "end": end,
        "secret_start": secret_end - col("secret_bytes"),
        "secret_end": secret_end,
    }
    return (
        candidates_df.drop("repository", "owner").distinct().withColumns(position_cols)
    )


def _with_secret_summary(
    docs: DataFrame, secrets_df: DataFrame, agg_expr: Column, output_col: str
) -> DataFrame:
    """Add ``output_col`` with an aggregate of each document's secrets, or null if it has none."""
    key_col = temp_column_name()
    summary_df = secrets_df.groupBy(struct("doc_id", "text_hash").alias(key_col)).agg(
        agg_expr.alias(output_col)
    )
    join_condition = struct("doc_id", xxhash64("text").alias("text_hash")) == col(
        key_col
    )
    return docs.join(summary_df, join_condition, "left").drop(key_col)


def redact_secrets(docs: DataFrame, **options) -> DataFrame:
    """Replace each non-example ``find_secrets`` result in ``text`` with ``[REDACTED]``. Keeps all rows and columns."""
    secrets_df = find_secrets(docs, **options).filter(col("verdict") != "example")
    spans_col = temp_column_name()
    annotated_df = _with_secret_summary(
        docs,
        secrets_df,
        merged(collect_list("secret_start"), collect_list("secret_end")),
        spans_col,
    )
    redacted_text = replace_spans(utf8_bytes("text"), col(spans_col), REDACTED).cast(
        "string"
    )
    return annotated_df.withColumn(
        "text", when(col(spans_col).isNull(), col("text")).otherwise(redacted_text)
    ).drop(spans_col)


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, with counts per high-confidence kind and of live and example secrets."""
    docs = read_documents(spark, data_dir)
    rule_position = array_position(lit([rule.kind for rule in RULES]), col("kind"))
    finding = struct("start", rule_position.alias("rule"), "end", "kind", "verdict")
    secrets_by_doc = find_secrets(docs).groupBy(
        struct("doc_id", "text_hash").alias("key")
    )
    keys_df = docs.select(
        struct("doc_id", xxhash64("text").alias("text_hash")).alias("key")
    )
    scanned_df = keys_df.join(
        secrets_by_doc.agg(sort_array(collect_list(finding)).alias("found")),
        "key",
        "left",
    )
    secrets = coalesce("found", array())

    def filter_secrets(field: str, *values: str) -> Column:
        return F.filter(secrets, lambda x: x[field].isin(*values))

    def format_spans(findings: Column) -> Column:
        return array_join(
            transform(
                findings, lambda x: concat_ws(":", x["kind"], x["start"], x["end"])
            ),
            ",",
        )

    return scanned_df.select(
        "key.doc_id",
        *(
            size(filter_secrets("kind", kind)).cast("long").alias(f"n_{kind}")
            for kind in HIGH_CONFIDENCE_KINDS
        ),
        sha2(format_spans(filter_secrets("kind", *HIGH_CONFIDENCE_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(secrets).alias("spans"),
        *(
            size(filter_secrets("verdict", verdict)).cast("long").alias(f"n_{verdict}")
            for verdict in ("live", "example")
        ),
    )

"""Forum analytics: author accuracy and influence, copy-posting rings, and top words and hashtags."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    count_if,
    explode,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    length,
    lit,
    max_by,
    sha2,
    signum,
    sort_array,
    transform,
    unhex,
    when,
    xxhash64,
)

from tickmood.functions.columns import all_not_null
from tickmood.functions.market import is_named_author, is_positive, relative_change
from tickmood.functions.statistics import has_multiple_values
from tickmood.functions.text import clean_text, extract_hashtags
from tickmood.operators.graphs import (
    RANK_TOLERANCE,
    bipartite_pagerank,
    connected_components,
)
from tickmood.operators.joins import join_lookup, union_by_name
from tickmood.operators.keyed import top_per_group
from tickmood.operators.lexicon import Lexicon
from tickmood.operators.series import MinuteBlocks
from tickmood.plans.gold import post_aggregates
from tickmood.plans.silver import SilverViews, standardize, with_parsed_timestamp
from tickmood.schemas import BINARY, DATE, MINUTE_KEY, SOCIAL_FEED, STRING, build_schema
from tickmood.sources.datasets import read_table
from tickmood.sources.scratch import materialize, new_scratch_path
from tickmood.sources.tables import DatePartitionedTable

AUTHOR_SKETCHES_SCHEMA = build_schema(ticker=STRING, event_date=DATE, authors=BINARY)

# 2 ** 14 registers take at most 8 KB and have a standard error of 0.8 percent.
_SKETCH_LG_K = 14
# A frequent-items sketch of this size has an error below 0.1 percent of the daily total.
_MAX_TRACKED_HASHTAGS = 4096


def compute_author_hit_rates(
    posts: DataFrame, ticks: DataFrame, horizon_minutes: int = 5
) -> DataFrame:
    """Compute how often each author's sentiment sign matches the direction of the close over ``horizon_minutes``."""
    minute = col("event_window").alias("window_start")
    valid_ticks = ticks.filter(is_positive("price"))
    closes = valid_ticks.groupBy(minute, "ticker").agg(
        max_by("price", "timestamp").alias("close")
    )
    blocks = MinuteBlocks(closes, after=horizon_minutes)
    price_moves = blocks.without_margins(
        blocks.rows.withColumn("later", blocks.at("close", horizon_minutes))
    ).filter(all_not_null("later"))

    direction = signum("sentiment_score")
    predictions = posts.filter(is_named_author() & (direction != 0)).select(
        minute, "ticker", "author", "sentiment_score"
    )
    is_hit = direction == signum(col("later") - col("close"))
    return (
        join_lookup(predictions, price_moves, MINUTE_KEY)
        .groupBy("author")
        .agg(
            count("*").alias("call_count"),
            count_if(is_hit).alias("hit_count"),
            (count_if(is_hit) / count("*")).alias("hit_rate"),
            avg(direction * relative_change("close", "later")).alias("mean_gain"),
        )
    )


def get_top_authors(posts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each ticker's ``top_n`` named authors by impact, with their share of the ticker's total impact."""
    author_totals = materialize(
        posts.groupBy("ticker", "author").agg(*post_aggregates())
    )
    ticker_totals = author_totals.groupBy("ticker").agg(
        F.sum("total_impact").alias("ticker_impact")
    )
    # Round totals to two decimals so that the ranking doesn't depend on floating-point summation order.
    order_by = [F.round("total_impact", 2).desc(), col("author")]
    return (
        top_per_group(
            author_totals.filter(is_named_author()), ["ticker"], order_by, top_n
        )
        .join(ticker_totals, "ticker")
        .select(
            "ticker",
            "author",
            "place",
            "post_count",
            "total_impact",
            (col("total_impact") / col("ticker_impact")).alias("impact_share"),
            col("social_sentiment").alias("sentiment"),
        )
    )


def get_top_sentiment_words(
    posts: DataFrame, lexicon: Lexicon, top_n: int = 10
) -> DataFrame:
    """Return each ticker's ``top_n`` words by absolute total valence across its posts."""
    scored_entries = sort_array(
        F.filter("entries", lambda entry: entry["valence"] != 0)
    )
    words = lexicon.with_entries(posts, "clean_body").select(
        "ticker", scored_entries.alias("scored")
    )
    # The array is sorted, so a word's first occurrence is the entry that differs from the previous one.
    flagged_entries = transform(
        "scored",
        lambda entry, i: entry.withField(
            "first", ~entry.eqNullSafe(get("scored", i - 1))
        ),
    )
    totals = (
        words.select("ticker", inline(flagged_entries))
        .groupBy("ticker", "token")
        .agg(
            count("*").alias("occurrences"),
            count_if("first").alias("post_count"),
            (count("*") * F.max("valence")).alias("total_valence"),
        )
    )
    top_words = top_per_group(
        totals, ["ticker"], [F.abs("total_valence").desc(), col("token")], top_n
    )
    return top_words.select(
        "ticker", "token", "place", "occurrences", "post_count", "total_valence"
    )


def compute_influence_pagerank(
    posts: DataFrame, tolerance: float = RANK_TOLERANCE
) -> DataFrame:
    """Run PageRank on the bipartite author-ticker graph, with edges weighted by total post impact."""
    edges = (
        posts.filter(is_named_author())
        .groupBy("author", "ticker")
        .agg(F.sum("impact_score"))
    )
    ranks_by_type = zip(
        ("author", "ticker"),
        bipartite_pagerank(edges.toDF("leaf", "hub", "weight"), tolerance=tolerance),
    )
    return union_by_name(
        ranks.toDF("node", "influence").select(lit(node_type).alias("node_type"), "*")
        for node_type, ranks in ranks_by_type
    )


def find_copy_posting_rings(posts: DataFrame, min_length: int = 40) -> DataFrame:
    """Find groups of authors connected by posting the same text about the same ticker in the same minute.

    Each author of a duplicated text is linked only to that text's lexicographically smallest author. This
    gives the same connected components as linking all pairs, with one edge per post.
    """
    duplicate_key = ["ticker", "event_window", "digest"]
    long_posts = posts.filter(is_named_author() & (length("clean_body") >= min_length))
    hashed_posts = materialize(
        long_posts.withColumn("digest", unhex(sha2("clean_body", 256))).select(
            *duplicate_key, "author"
        )
    )
    duplicates = (
        hashed_posts.groupBy(*duplicate_key)
        .agg(when(has_multiple_values("author"), F.min("author")).alias("a"))
        .filter(all_not_null("a"))
    )
    edges = join_lookup(hashed_posts, duplicates, duplicate_key).select(
        "a", col("author").alias("b")
    )
    return connected_components(edges).toDF("author", "ring_id", "ring_size")


def author_sketches(posts: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of named authors per ticker and date, in ``AUTHOR_SKETCHES_SCHEMA``."""
    named_posts = posts.filter(all_not_null("ticker") & is_named_author())
    # Hash the names first, because the sketch would ignore an author whose name is the empty string.
    return named_posts.groupBy(
        "ticker", col("timestamp").cast("date").alias("event_date")
    ).agg(hll_sketch_agg(xxhash64("author"), _SKETCH_LG_K).alias("authors"))


def estimate_distinct_authors(sketches: DataFrame) -> DataFrame:
    """Estimate distinct authors per ticker and date, plus an all-dates rollup per ticker with a null date."""
    overall = sketches.groupBy("ticker").agg(hll_union_agg("authors").alias("authors"))
    estimate = hll_sketch_estimate("authors").alias("approx_authors")
    return union_by_name([sketches, overall]).select("ticker", "event_date", estimate)


def find_trending_hashtags(
    bronze_social: DataFrame, min_share: float = 0.0075
) -> DataFrame:
    """Find, in one pass, the hashtags with an estimated share of at least ``min_share`` of a date's hashtag uses.

    With the default threshold, every tag with at least 1 percent is included and none below 0.5 percent.
    """
    posts = with_parsed_timestamp(bronze_social.filter(col("body").contains("#")))
    hashtag_uses = posts.select(
        col("timestamp").cast("date").alias("event_date"),
        explode(extract_hashtags(clean_text("body"))),
    )
    top_k = call_function(
        "approx_top_k", col("col"), lit(int(2 / min_share)), lit(_MAX_TRACKED_HASHTAGS)
    )
    daily_top_k = hashtag_uses.groupBy("event_date").agg(
        top_k.alias("leaders"), count("*").alias("day_total")
    )
    hashtag_counts = daily_top_k.select(
        "event_date", inline("leaders").alias("hashtag", "approx_count"), "day_total"
    )
    return hashtag_counts.filter(col("approx_count") >= min_share * col("day_total"))


def author_track_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each forum author's sentiment predicts the direction of the subsequent price move."""
    silver = SilverViews(spark, data_dir)
    return compute_author_hit_rates(silver.posts(keyless=False), silver.ticks())


def top_authors_per_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten authors with the highest weight in each ticker's social sentiment."""
    return get_top_authors(SilverViews(spark, data_dir).posts())


def sentiment_driver_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten words that contribute most to each ticker's social sentiment, positively or negatively."""
    silver = SilverViews(spark, data_dir)
    return get_top_sentiment_words(silver.posts(), silver.lexicon)


def author_ticker_rank(
    spark: SparkSession, data_dir: str, tolerance: float = RANK_TOLERANCE
) -> DataFrame:
    """Rank authors and tickers by mutual influence, using bipartite PageRank."""
    return compute_influence_pagerank(
        SilverViews(spark, data_dir, scored=False).posts(keyless=False), tolerance
    )


def copy_posting_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rings of accounts that promote a ticker by posting the same text in the same minute."""
    return find_copy_posting_rings(
        SilverViews(spark, data_dir, scored=False).posts(keyless=False)
    )


def approx_distinct_authors(
    spark: SparkSession, data_dir: str, sketch_dir: str | None = None
) -> DataFrame:
    """Estimate how many authors discuss each ticker, per day and overall, from stored daily sketches."""
    sketch_table = DatePartitionedTable(
        spark,
        sketch_dir or new_scratch_path(spark, "author_sketches"),
        AUTHOR_SKETCHES_SCHEMA,
        "event_date",
    )
    sketch_table.replace_days(
        author_sketches(
            standardize(
                read_table(spark, data_dir, SOCIAL_FEED.bronze_name), SOCIAL_FEED
            )
        )
    )
    return estimate_distinct_authors(sketch_table.read())


def approx_trending_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's most used forum hashtags, with approximate counts."""
    return find_trending_hashtags(read_table(spark, data_dir, SOCIAL_FEED.bronze_name))

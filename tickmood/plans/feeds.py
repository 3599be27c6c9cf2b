"""Producer jobs that build messages from vendor polls, fetched articles, the forum archive and bronze tables."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_max,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    get,
    greatest,
    inline,
    lit,
    lower,
    max_by,
    min_by,
    nanvl,
    size,
    sort_array,
    struct,
    substring,
    timestamp_add,
    transform,
    try_divide,
)

from tickmood.concurrency import run_concurrently
from tickmood.functions.clock import (
    EPOCH,
    MICROS_PER_HOUR,
    epoch_micros,
    instant,
    format_iso_timestamp,
)
from tickmood.functions.columns import ColumnOrName, all_not_null
from tickmood.functions.market import (
    UNKNOWN_SECTOR,
    is_number,
    relative_change,
    round_price,
    to_integer_volume,
)
from tickmood.functions.text import concat_texts, or_empty, padded
from tickmood.operators.joins import union_by_name
from tickmood.operators.keyed import top_per_group
from tickmood.operators.matching import with_matches
from tickmood.operators.numbering import write_with_row_numbers
from tickmood.operators.series import MAX, with_preceding_aggregates
from tickmood.schemas import (
    FEEDS,
    TIMESTAMP_NTZ,
    LONG,
    MARKET_FEED,
    NEWS_FEED,
    SOCIAL_FEED,
    Feed,
    build_schema,
)
from tickmood.sources.broker import Broker, FileBroker, Topics, to_messages
from tickmood.sources.datasets import read_table
from tickmood.sources.exports import DATED_POST_COLUMNS, read_post_export
from tickmood.sources.files import HadoopPath, ManagedDirectory
from tickmood.sources.scratch import materialize, new_scratch_path

# Number of latest bar times considered per poll, and maximum length of the post body in a message.
BARS_PER_POLL = 3
MAX_BODY_LENGTH = 3000
# Fallback price and volume for an asset that has no vendor price.
DEFAULT_ANCHOR = {"price": 100.0, "volume": 1000}
# Start time and interval between posts when replaying an export without timestamps.
REPLAY_START = datetime(2025, 3, 10, 22, 10)
REPLAY_SECONDS = 2

POLLER_WATERMARKS_SCHEMA = build_schema(poller_id=LONG, handled_until=TIMESTAMP_NTZ)

_BAR_KEY = ("bar_time", "poller_id", "ticker")
# Each run gets a message ID range of this size, above the ranges of all earlier runs.
_MESSAGES_PER_RUN = 10**12


def select_new_bars(
    polls: DataFrame,
    watermarks: DataFrame | None = None,
    bars_per_poll: int = BARS_PER_POLL,
) -> DataFrame:
    """Return the valid bars that their poller has not seen before.

    A bar is new if it is among its poll's ``bars_per_poll`` latest bar times, and later than both the
    bars of that poller's earlier polls and its watermark from earlier runs.
    """
    poll_key = ["poller_id", "polled_at"]
    latest_bar_times = top_per_group(
        polls.select(*poll_key, "bar_time").distinct(),
        poll_key,
        [desc("bar_time")],
        bars_per_poll,
    )
    per_poll = latest_bar_times.groupBy(*poll_key).agg(
        collect_list("bar_time").alias("bar_times")
    )
    with_watermark = with_preceding_aggregates(
        per_poll,
        ["poller_id"],
        epoch_micros("polled_at"),
        [MICROS_PER_HOUR],
        {"seen": (MAX, array_max("bar_times"))},
    )
    if watermarks is not None:
        with_watermark = with_watermark.join(
            watermarks, "poller_id", "left"
        ).withColumn("seen", greatest("seen", "handled_until"))
    candidates = with_watermark.withColumn("bar_time", explode("bar_times"))
    new_bar_times = candidates.filter(
        col("seen").isNull() | (col("bar_time") > col("seen"))
    )
    # Only a bar's first occurrence can be new, so deduplicate before the shuffle.
    first_seen_bars = (
        polls.filter(is_number("close_price") & all_not_null("volume"))
        .groupBy(*_BAR_KEY)
        .agg(
            F.min("polled_at").alias("polled_at"),
            min_by("close_price", "polled_at").alias("close_price"),
            min_by("volume", "polled_at").alias("volume"),
        )
    )
    return first_seen_bars.join(new_bar_times, ["bar_time", *poll_key], "left_semi")


def bars_to_ticks(
    bars: DataFrame, assets: DataFrame, decimals: int = 2, min_volume: int | None = None
) -> DataFrame:
    """Convert bars to ticks with a rounded price, an integer volume, and the asset's sector and name."""
    return bars.join(
        assets.select("ticker", "sector", "name"), "ticker", "left"
    ).select(
        "poller_id",
        "polled_at",
        format_iso_timestamp("bar_time").alias("timestamp"),
        "ticker",
        round_price("close_price", decimals).alias("price"),
        to_integer_volume("volume", missing=0, least=min_volume).alias("volume"),
        coalesce("sector", lit(UNKNOWN_SECTOR)).alias("sector"),
        coalesce("name", "ticker").alias("name"),
    )


def send_new_bars(
    polls: DataFrame,
    assets: DataFrame,
    broker: Broker,
    watermarks_dir: str,
    topics: Topics = Topics(),
) -> DataFrame:
    """Send the bars that no earlier run has processed to the market topic, and return them as ticks.

    A run commits each poller's target watermark before sending. If it is interrupted after that, the next
    run resends exactly the same bars under the same batch tag, even if more polls have arrived since.
    """
    spark = polls.sparkSession
    runs_dir = HadoopPath(polls.sparkSession, watermarks_dir)

    def get_run_dir(run_id: int) -> HadoopPath:
        return runs_dir / f"{run_id:010d}"

    def read_watermarks(run_id: int) -> DataFrame | None:
        return (
            spark.read.schema(POLLER_WATERMARKS_SCHEMA).parquet(
                get_run_dir(run_id).path
            )
            if run_id >= 0
            else None
        )

    def send_batch(run_id: int, bars: DataFrame) -> DataFrame:
        ticks = write_with_row_numbers(
            bars_to_ticks(bars, assets),
            ["polled_at", "poller_id", "ticker", "timestamp"],
            "place",
        ).rows
        broker.send(
            build_tick_messages(
                ticks, run_id * _MESSAGES_PER_RUN + col("place"), topics
            ),
            f"bars-{run_id:010d}",
        )
        (get_run_dir(run_id) / "_sent").touch()
        return ticks.drop("place", "polled_at")

    run_id, resent_batches = len(runs_dir.names()), []
    if run_id and not (get_run_dir(run_id - 1) / "_sent").exists():
        unsent_bars = select_new_bars(polls, read_watermarks(run_id - 2)).join(
            read_watermarks(run_id - 1), "poller_id"
        )
        resent_batches.append(
            send_batch(
                run_id - 1, unsent_bars.filter(col("bar_time") <= col("handled_until"))
            )
        )

    staging_dir = ManagedDirectory(runs_dir, "_draft")
    poller_marks(polls, read_watermarks(run_id - 1)).write.parquet(
        staging_dir.path, mode="append"
    )
    staging_dir.rename(get_run_dir(run_id))
    return union_by_name(
        [
            *resent_batches,
            send_batch(run_id, select_new_bars(polls, read_watermarks(run_id - 1))),
        ]
    )


def poller_marks(polls: DataFrame, previous_watermarks: DataFrame | None) -> DataFrame:
    """Return each poller's latest bar time across both inputs, in ``POLLER_WATERMARKS_SCHEMA``."""
    bar_times = polls.select("poller_id", col("bar_time").alias("handled_until"))
    if previous_watermarks is not None:
        bar_times = bar_times.unionByName(previous_watermarks)
    return bar_times.groupBy("poller_id").agg(
        F.max("handled_until").alias("handled_until")
    )


def compute_bar_revisions(polls: DataFrame) -> DataFrame:
    """Measure, per ticker, how much the sent bars differ from their poller's latest version of them.

    A bar is sent only once, when it is first seen, and is often incomplete at that point.
    """
    final_bars = (
        polls.filter(is_number("close_price") & is_number("volume"))
        .groupBy(*_BAR_KEY)
        .agg(
            max_by("close_price", "polled_at").alias("final_price"),
            max_by("volume", "polled_at").alias("final_volume"),
        )
    )
    sent_bars = select_new_bars(polls).withColumn("volume", nanvl("volume", lit(0.0)))
    is_revised = (col("close_price") != col("final_price")) | (
        col("volume") != col("final_volume")
    )
    return (
        sent_bars.join(final_bars, list(_BAR_KEY))
        .groupBy("ticker")
        .agg(
            count("*").alias("bar_count"),
            count_if(is_revised).alias("revised_count"),
            avg(F.abs(relative_change("final_price", "close_price"))).alias(
                "mean_price_error"
            ),
            try_divide(F.sum("volume"), F.sum("final_volume")).alias(
                "sent_volume_share"
            ),
        )
    )


def extract_asset_terms(assets: DataFrame, *extra_columns: ColumnOrName) -> DataFrame:
    """Return one row per asset and distinct lowercase ``term`` from its name, keywords and ``extra_columns``."""
    terms = concat(array("name", *extra_columns), coalesce("search_keywords", array()))
    exploded = assets.withColumn(
        "term", explode(array_distinct(transform(terms, lower)))
    )
    return exploded.filter(col("term") != "")


def tag_articles(articles: DataFrame, assets: DataFrame) -> DataFrame:
    """Tag each article with the tickers and sectors whose terms occur in it as substrings, even inside a word."""
    terms = extract_asset_terms(assets).withColumn("label", struct("ticker", "sector"))
    return with_matches(
        articles, lower(concat_texts("title", "description")), terms, "assets"
    ).select(
        "fetch_id",
        "fetched_at",
        col("published_at").alias("timestamp"),
        col("source.name").alias("source"),
        "title",
        or_empty("description").alias("description"),
        "url",
        col("assets.ticker").alias("related_tickers"),
        sort_array(array_distinct(array_compact("assets.sector"))).alias("sector_tags"),
    )


def tag_posts(archive: DataFrame, assets: DataFrame) -> DataFrame:
    """Return the posts that contain a space-delimited asset ticker or term, tagged with the matching tickers.

    The full text is searched; only the message ``body`` is truncated.
    """
    phrases = extract_asset_terms(assets, "ticker").select(
        padded("term").alias("term"), col("ticker").alias("label")
    )
    tagged = with_matches(
        archive,
        padded(lower(concat_texts("title", "selftext"))),
        phrases,
        "related_tickers",
    )
    return tagged.filter(size("related_tickers") > 0).select(
        "record_id",
        col("created_at").alias("timestamp"),
        col("id").alias("original_id"),
        "author",
        "title",
        substring(or_empty("selftext"), 1, MAX_BODY_LENGTH).alias("body"),
        "score",
        "num_comments",
        "upvote_ratio",
        "related_tickers",
    )


def build_replay_posts(
    export: DataFrame, assets: DataFrame, start: datetime = REPLAY_START
) -> DataFrame:
    """Apply ``tag_posts`` to an undated export, adding ``send_no`` in ``record_id`` order and timestamps from ``start``.

    ``record_id`` may be of any sortable type. Empty strings are treated as null, as they are in a CSV file.
    """
    undated = export.replace("", None, ["id", "author", "title"]).withColumn(
        "created_at", instant(None)
    )
    posts = write_with_row_numbers(
        materialize(tag_posts(undated, assets)), ["record_id"], "send_no"
    ).rows.drop("record_id")
    offset_seconds = (col("send_no") - 1) * REPLAY_SECONDS
    return posts.withColumn(
        "timestamp", timestamp_add("SECOND", offset_seconds, instant(start))
    )


def send_replayed_posts(
    export: DataFrame,
    assets: DataFrame,
    broker: Broker,
    start: datetime = REPLAY_START,
    topics: Topics = Topics(),
) -> DataFrame:
    """Send the ``build_replay_posts`` rows and return them as sent. Idempotent per ``start`` with a file broker."""
    posts = build_replay_posts(export, assets, start)
    messages = build_post_messages(
        posts.withColumnRenamed("send_no", "record_id"),
        topics,
        sent_at=col("timestamp"),
    )
    broker.send(messages, f"posts-from-{start:%Y%m%dT%H%M%S%f}")
    return posts.withColumn("timestamp", format_iso_timestamp("timestamp"))


def send_all_feeds(
    polls: DataFrame,
    articles: DataFrame,
    export: DataFrame,
    assets: DataFrame,
    broker: Broker,
    watermarks_dir: str,
) -> None:
    """Run the market, news and social feeds concurrently."""
    run_concurrently(
        polls.sparkSession,
        [
            lambda: send_new_bars(polls, assets, broker, watermarks_dir),
            lambda: broker.send(
                build_article_messages(tag_articles(articles, assets)), "articles"
            ),
            lambda: send_replayed_posts(export, assets, broker),
        ],
    )


def build_tick_messages(
    ticks: DataFrame, message_id: Column, topics: Topics = Topics()
) -> DataFrame:
    payload = MARKET_FEED.payload.names
    return to_messages(
        ticks,
        topics.market,
        number=message_id,
        key="ticker",
        sent_at="polled_at",
        payload=payload,
    )


def build_article_messages(
    tagged_articles: DataFrame, topics: Topics = Topics()
) -> DataFrame:
    payload = [*NEWS_FEED.payload.names, "sector_tags"]
    return to_messages(
        tagged_articles,
        topics.news,
        number="fetch_id",
        key="url",
        sent_at="fetched_at",
        payload=payload,
    )


def build_post_messages(
    tagged_posts: DataFrame, topics: Topics = Topics(), sent_at: Column | None = None
) -> DataFrame:
    """Build social messages. ``sent_at`` defaults to the latest post time, so a retry produces identical messages."""
    payload: list[Column | str] = [format_iso_timestamp("timestamp").alias("timestamp")]
    payload += [
        name for name in tagged_posts.columns if name not in ("record_id", "timestamp")
    ]
    if sent_at is None:
        sent_at = instant(tagged_posts.agg(F.max("timestamp")).first()[0] or EPOCH)
    return to_messages(
        tagged_posts,
        topics.social,
        number="record_id",
        key="original_id",
        sent_at=sent_at,
        payload=payload,
    )


def build_replay_messages(
    bronze: DataFrame, feed: Feed, topics: Topics = Topics()
) -> DataFrame:
    """Build the deduplicated messages from which a bronze table can be re-ingested."""
    key = {
        MARKET_FEED.name: col("ticker"),
        NEWS_FEED.name: col("url"),
        SOCIAL_FEED.name: get("related_tickers", 0),
    }[feed.name]
    return to_messages(
        bronze.drop("ingestion_date").distinct(),
        topics.of(feed),
        number="arrival_id",
        key=key,
        sent_at="kafka_arrival_ts",
        payload=feed.payload.names,
    )


def get_latest_valid_bars(polls: DataFrame, assets: DataFrame) -> DataFrame:
    """Return each asset's latest bar with a valid price, or ``DEFAULT_ANCHOR`` if it has none."""
    latest_bar = F.max(
        struct("bar_time", "polled_at", "poller_id", "close_price", "volume")
    )
    anchors = (
        polls.filter(is_number("close_price"))
        .groupBy("ticker")
        .agg(latest_bar.alias("bar"))
        .select(
            "ticker",
            "bar.bar_time",
            col("bar.close_price").alias("price"),
            to_integer_volume("bar.volume", missing=1).alias("volume"),
        )
    )
    return (
        assets.select("ticker").join(anchors, "ticker", "left").fillna(DEFAULT_ANCHOR)
    )


def audit_terms(articles: DataFrame, assets: DataFrame) -> DataFrame:
    """Count the articles that match each asset term as a substring, as a phrase, and as the asset's only match."""
    terms = extract_asset_terms(assets).select("ticker", "term")
    texts = articles.select(lower(concat_texts("title", "description")).alias("text"))
    matched = with_matches(
        texts, col("text"), terms.withColumn("label", struct("ticker", "term")), "hits"
    )

    def add_match_flags(hit: Column, i: Column) -> Column:
        # Hits are sorted by ticker, so any other term of the same asset is adjacent.
        same_as_prev, same_as_next = (
            get("hits", i + offset)["ticker"].eqNullSafe(hit["ticker"])
            for offset in (-1, 1)
        )
        is_phrase = padded("text").contains(padded(hit["term"]))
        return hit.withField("phrase", is_phrase).withField(
            "sole", ~(same_as_prev | same_as_next)
        )

    counts = (
        matched.select(inline(transform("hits", add_match_flags)))
        .groupBy("ticker", "term")
        .agg(
            count("*").alias("substring_hits"),
            count_if("phrase").alias("phrase_hits"),
            count_if("sole").alias("sole_hits"),
        )
    )
    return terms.join(counts, ["ticker", "term"], "left").fillna(0)


def market_bar_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate overlapping vendor polls, send each new bar as a market message, and return the sent ticks."""
    polls, assets = (
        read_table(spark, data_dir, name) for name in ("polled_bars", "assets")
    )
    return send_new_bars(
        polls,
        assets,
        _create_temp_broker(spark),
        new_scratch_path(spark, "poller_marks"),
    )


def sent_bar_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the price and volume error caused by sending market bars before they are complete."""
    return compute_bar_revisions(read_table(spark, data_dir, "polled_bars"))


def news_tagging_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag fetched articles with assets and sectors, send them as news messages, and return them."""
    articles, assets = (
        read_table(spark, data_dir, name) for name in ("fetched_articles", "assets")
    )
    tagged = materialize(tag_articles(articles, assets))
    _create_temp_broker(spark).send(build_article_messages(tagged), "articles")
    return tagged.drop("fetched_at")


def post_archive_feed(
    spark: SparkSession, data_dir: str, csv_path: str | None = None
) -> DataFrame:
    """Send the archived posts that mention an asset as social messages, and return them.

    Posts are read from the CSV export at ``csv_path`` if given, otherwise from the dataset's archive table.
    """
    if csv_path:
        archive = read_post_export(spark, csv_path, DATED_POST_COLUMNS)
    else:
        archive = read_table(spark, data_dir, "post_archive")
    tagged = materialize(tag_posts(archive, read_table(spark, data_dir, "assets")))
    _create_temp_broker(spark).send(build_post_messages(tagged), "posts")
    return tagged


def message_replay_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize the bronze tables to keyed JSON messages, and return them with string keys and values."""
    broker = _create_temp_broker(spark)
    broker.send(
        union_by_name(
            build_replay_messages(read_table(spark, data_dir, feed.bronze_name), feed)
            for feed in FEEDS
        ),
        "replay",
    )
    return (
        broker.table()
        .read()
        .select(
            "topic",
            "arrival_id",
            col("key").cast("string"),
            col("value").cast("string"),
            "timestamp",
        )
    )


def anchor_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each asset's latest valid vendor price and volume, falling back to defaults."""
    return get_latest_valid_bars(
        read_table(spark, data_dir, "polled_bars"),
        read_table(spark, data_dir, "assets"),
    )


def keyword_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare substring and phrase matching for each asset term, to find keywords that cause false positives."""
    return audit_terms(
        read_table(spark, data_dir, "fetched_articles"),
        read_table(spark, data_dir, "assets"),
    )


def _create_temp_broker(spark: SparkSession) -> FileBroker:
    return FileBroker(spark, new_scratch_path(spark, "messages"))

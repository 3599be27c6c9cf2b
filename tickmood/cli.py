"""The command line: one command per job. Spark's own settings come from ``spark-submit``."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from tickmood.functions.valence import SCORERS
from tickmood.operators.lexicon import Lexicon
from tickmood.plans import feeds, rescoring
from tickmood.plans.dashboard import publish_dashboard
from tickmood.plans.gold import recompute_range
from tickmood.plans.maintenance import (
    GOLD_RETENTION,
    SILVER_RETENTION,
    build_maintenance_policies,
    maintain_tables,
)
from tickmood.plans.publishing import publish_gold
from tickmood.reports import Report, discover_reports
from tickmood.schemas import (
    ASSET_SCHEMA,
    FEEDS,
    FETCHED_ARTICLE_SCHEMA,
    LEXICON_SCHEMA,
    PHRASE_SCHEMA,
    POLLED_BAR_SCHEMA,
    POST_ARCHIVE_SCHEMA,
)
from tickmood.session import build_session
from tickmood.sources.broker import Broker, FileBroker, KafkaBroker, Topics
from tickmood.sources.exports import (
    DATED_POST_COLUMNS,
    MissingColumns,
    read_asset_catalog,
    read_post_export_without_ids,
    read_post_export,
)
from tickmood.sources.lake import Lake
from tickmood.sources.scratch import materialize
from tickmood.streaming.bronze import archive_bronze, start_bronze, start_quarantine
from tickmood.streaming.gold import GoldSettings, run_gold, run_pipeline
from tickmood.streaming.live import LiveLake
from tickmood.streaming.runner import Pace, run
from tickmood.streaming.silver import start_silver
from tickmood.streaming.views import VIEWS, run_view, get_view_maintenance_targets
from tickmood.streaming.windows import STATE_RETENTION_MINUTES


def bronze(spark: SparkSession, args: Namespace) -> None:
    """Land the three topics as typed, dated tables."""
    run(
        start_bronze(
            _build_broker(spark, args),
            _lake(spark, args),
            _build_topics(args),
            _build_trigger_settings(args),
        )
    )


def silver(spark: SparkSession, args: Namespace) -> None:
    """Standardise, score and upsert what bronze has landed."""
    run(
        start_silver(
            _lake(spark, args),
            _load_lexicon(spark, args),
            _build_trigger_settings(args),
        )
    )


def gold(spark: SparkSession, args: Namespace) -> None:
    """Keep the minute table current from silver."""
    run_gold(
        _lake(spark, args), _build_gold_settings(args), _build_trigger_settings(args)
    )


def layers(spark: SparkSession, args: Namespace) -> None:
    """Run bronze, silver and gold in one application."""
    lake = _lake(spark, args)
    lexicon = _load_lexicon(spark, args)
    run_pipeline(
        _build_broker(spark, args),
        lake,
        lexicon,
        _build_topics(args),
        _build_gold_settings(args),
        _build_trigger_settings(args),
    )


def live(spark: SparkSession, args: Namespace) -> None:
    """Run silver, gold and their upkeep as one stream, which never has to be stopped."""
    interval = timedelta(hours=args.upkeep_hours)
    job = LiveLake(
        _lake(spark, args),
        _load_lexicon(spark, args),
        _build_gold_settings(args),
        interval,
        *_get_retention_periods(args),
    )
    job.run(_build_trigger_settings(args))


def quarantine(spark: SparkSession, args: Namespace) -> None:
    """Set faulty messages aside and pass the others on to a folder."""
    messages = _build_broker(spark, args).stream(_build_topics(args).names())
    run(
        start_quarantine(
            messages,
            _lake(spark, args),
            FileBroker(spark, args.onward),
            _build_topics(args),
            _build_trigger_settings(args),
        )
    )


def view(spark: SparkSession, args: Namespace) -> None:
    """Keep one of the live views current."""
    run_view(
        _lake(spark, args),
        args.name,
        _build_trigger_settings(args),
        args.horizon_minutes,
    )


def recompute(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a time range of the minute table from silver."""
    recompute_range(_lake(spark, args), args.start, args.end)


def rescore(spark: SparkSession, args: Namespace) -> None:
    """Score the stored texts with another scorer or lexicon, and bring gold in line."""
    rescoring.rescore(_lake(spark, args), _load_lexicon(spark, args))


def archive(spark: SparkSession, args: Namespace) -> None:
    """Bring the compacted copies of the bronze tables up to date."""
    for feed in FEEDS:
        archive_bronze(_lake(spark, args), feed)


def publish(spark: SparkSession, args: Namespace) -> None:
    """Enter the minute table in the SQL catalogue."""
    print(publish_gold(_lake(spark, args), args.namespace))


def upkeep(spark: SparkSession, args: Namespace) -> int:
    """Delete expired rows and compact files; the exit status is the number of tables that failed."""
    lake = _lake(spark, args)
    outcome = maintain_tables(
        spark,
        build_maintenance_policies(lake, *_get_retention_periods(args))
        + get_view_maintenance_targets(lake),
        args.now or _utc_now(),
    )
    outcome.show(truncate=False)
    return outcome.filter("status <> 'ok'").count()


def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Publish the dashboard's tables from the minute table."""
    publish_dashboard(_lake(spark, args).gold().read(), args.output)


def send_bars(spark: SparkSession, args: Namespace) -> None:
    """Send the vendor's bars that no earlier run has handled."""
    polls = spark.read.schema(POLLED_BAR_SCHEMA).parquet(args.input)
    feeds.send_new_bars(
        polls,
        _load_assets(spark, args),
        _build_broker(spark, args),
        args.marks,
        _build_topics(args),
    )


def send_news(spark: SparkSession, args: Namespace) -> None:
    """Tag fetched articles and send them."""
    tagged = feeds.tag_articles(
        spark.read.schema(FETCHED_ARTICLE_SCHEMA).parquet(args.input),
        _load_assets(spark, args),
    )
    _build_broker(spark, args).send(
        feeds.build_article_messages(tagged, _build_topics(args)),
        f"articles-{args.run_id}",
    )


def send_posts(spark: SparkSession, args: Namespace) -> None:
    """Send the archived posts that mention an asset; those of a CSV export without times are replayed as live."""
    assets = _load_assets(spark, args)
    broker = _build_broker(spark, args)
    if not args.csv:
        posts = spark.read.schema(POST_ARCHIVE_SCHEMA).parquet(args.input)
    else:
        try:
            posts = read_post_export(spark, args.input, DATED_POST_COLUMNS)
        except MissingColumns:
            export = read_post_export_without_ids(spark, args.input)
            feeds.send_replayed_posts(
                export, assets, broker, args.start or _utc_now(), _build_topics(args)
            )
            return
    broker.send(
        feeds.build_post_messages(
            materialize(feeds.tag_posts(posts, assets)), _build_topics(args)
        ),
        f"posts-{args.run_id}",
    )


def replay(spark: SparkSession, args: Namespace) -> None:
    """Send a lake's bronze rows as messages again."""
    for feed in FEEDS:
        messages = feeds.build_replay_messages(
            _lake(spark, args).bronze(feed).read(), feed, _build_topics(args)
        )
        _build_broker(spark, args).send(messages, f"replay-{feed.name}-{args.run_id}")


def report(spark: SparkSession, args: Namespace) -> None:
    """Run a query over a dataset folder."""
    result = args.query(
        spark,
        args.data,
        **{name: getattr(args, name) for name in _get_query_parameters(args.query)},
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="tickmood", description="Per-minute price and sentiment tables, on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(job: Callable, *groups: Callable[[ArgumentParser], None]) -> ArgumentParser:
        command = commands.add_parser(
            job.__name__.replace("_", "-"), help=job.__doc__, description=job.__doc__
        )
        command.set_defaults(job=job)
        for add_options in groups:
            add_options(command)
        return command

    add(bronze, _broker_options, _lake_options, _pace_options)
    add(silver, _lake_options, _lexicon_options, _pace_options)
    add(gold, _lake_options, _gold_options, _pace_options)
    add(
        layers,
        _broker_options,
        _lake_options,
        _lexicon_options,
        _gold_options,
        _pace_options,
    )

    command = add(
        live,
        _lake_options,
        _lexicon_options,
        _gold_options,
        _retention_options,
        _pace_options,
    )
    command.add_argument(
        "--upkeep-hours",
        type=float,
        default=24,
        help="arrival time between two upkeeps",
    )
    command = add(quarantine, _broker_options, _lake_options, _pace_options)
    command.add_argument(
        "--onward", required=True, help="folder for the sound messages"
    )
    command = add(view, _lake_options, _pace_options)
    command.add_argument("name", choices=VIEWS)
    command.add_argument(
        "--arrivals-per-step",
        type=int,
        help="size of a step of the alerts and the change log",
    )
    command.add_argument(
        "--horizon-minutes",
        type=int,
        default=STATE_RETENTION_MINUTES,
        help="how long windows stay open",
    )
    command = add(recompute, _lake_options)
    command.add_argument("--start", type=utc_time, required=True, help="first minute")
    command.add_argument(
        "--end", type=utc_time, required=True, help="first minute to leave as it is"
    )
    add(rescore, _lake_options, _lexicon_options)
    add(archive, _lake_options)
    add(publish, _lake_options).add_argument("--namespace", default="default")
    command = add(upkeep, _lake_options, _retention_options)
    command.add_argument(
        "--now", type=utc_time, help="the time that retention counts back from"
    )
    command = add(dashboard, _lake_options)
    command.add_argument(
        "--output", required=True, help="a folder that doesn't exist yet"
    )

    command = add(send_bars, _feed_options, _broker_options)
    command.add_argument(
        "--marks",
        required=True,
        help="folder that remembers how far each poller was handled",
    )
    add(send_news, _feed_options, _broker_options, _run_options)
    command = add(send_posts, _feed_options, _broker_options, _run_options)
    command.add_argument("--csv", action="store_true", help="the input is a CSV export")
    command.add_argument(
        "--start",
        type=utc_time,
        help="when the replay of an export without times begins",
    )
    add(replay, _lake_options, _broker_options, _run_options)

    _add_report_subcommands(add(report))
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tickmood").setLevel(logging.INFO)
    return args.job(build_session(f"tickmood-{args.job.__name__}"), args) or 0


def utc_time(text: str) -> datetime:
    """An ISO-8601 time as naive UTC; without an offset it is taken as UTC."""
    moment = datetime.fromisoformat(text)
    return moment.astimezone(UTC).replace(tzinfo=None) if moment.tzinfo else moment


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None, microsecond=0)


def _add_report_subcommands(command: ArgumentParser) -> None:
    """One subcommand per query, with an option for each of its further parameters."""
    readers = {"int": int, "float": float, "str": str, "datetime": utc_time}
    names = command.add_subparsers(required=True, metavar="NAME")
    for name, query in discover_reports().items():
        one = names.add_parser(
            name, help=query.__doc__.splitlines()[0], description=query.__doc__
        )
        one.set_defaults(query=query)
        one.add_argument("--data", required=True, help="dataset folder")
        one.add_argument(
            "--output",
            help="new Parquet folder for the result; without it, the first rows are shown",
        )
        for option, parameter in _get_query_parameters(query).items():
            reader = readers[parameter.annotation.removesuffix(" | None")]
            one.add_argument(
                f"--{option.replace('_', '-')}", type=reader, default=parameter.default
            )


def _get_query_parameters(query: Report) -> dict[str, inspect.Parameter]:
    return dict(list(inspect.signature(query).parameters.items())[2:])


def _broker_options(command: ArgumentParser) -> None:
    place = command.add_mutually_exclusive_group(required=True)
    place.add_argument("--messages", metavar="FOLDER", help="messages kept as Parquet")
    place.add_argument(
        "--kafka", metavar="SERVERS", help="bootstrap servers of a Kafka cluster"
    )
    command.add_argument(
        "--tls-authority", metavar="PEM", help="certificate of the cluster's authority"
    )
    command.add_argument(
        "--tls-certificate", metavar="PEM", help="this client's certificate"
    )
    command.add_argument("--tls-key", metavar="PEM", help="this client's private key")
    command.add_argument(
        "--kafka-option",
        nargs=2,
        action="append",
        default=[],
        metavar=("NAME", "VALUE"),
        help="a further option of Spark's Kafka connector, such as maxOffsetsPerTrigger",
    )
    for feed in FEEDS:
        command.add_argument(f"--{feed.name}-topic", default=Topics().of(feed))


def _build_broker(spark: SparkSession, args: Namespace) -> Broker:
    if args.kafka:
        pem_files = args.tls_authority, args.tls_certificate, args.tls_key
        return KafkaBroker(spark, args.kafka, *pem_files, dict(args.kafka_option))
    return FileBroker(spark, args.messages, getattr(args, "files_per_batch", None))


def _build_topics(args: Namespace) -> Topics:
    return Topics(args.market_topic, args.news_topic, args.social_topic)


def _lake_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--lake", required=True, help="folder of the bronze, silver and gold tables"
    )


def _lake(spark: SparkSession, args: Namespace) -> Lake:
    return Lake.under(spark, args.lake)


def _pace_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--follow",
        action="store_true",
        help="keep running once the present input is done",
    )
    command.add_argument(
        "--interval", default="30 seconds", help="time between batches when following"
    )
    command.add_argument(
        "--files-per-batch", type=int, help="most input files that one batch takes"
    )


def _build_trigger_settings(args: Namespace) -> Pace:
    return Pace(
        args.follow,
        args.interval,
        args.files_per_batch,
        getattr(args, "arrivals_per_step", None),
    )


def _retention_options(command: ArgumentParser) -> None:
    command.add_argument("--silver-days", type=float, default=SILVER_RETENTION.days)
    command.add_argument("--gold-days", type=float, default=GOLD_RETENTION.days)


def _get_retention_periods(args: Namespace) -> tuple[timedelta, timedelta]:
    return timedelta(days=args.silver_days), timedelta(days=args.gold_days)


def _lexicon_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--lexicon", required=True, help="Parquet table of scored words"
    )
    command.add_argument("--scorer", choices=SCORERS, default="plain")
    command.add_argument(
        "--phrases",
        help="Parquet table of idioms and special phrases for the full scorer",
    )


def _load_lexicon(spark: SparkSession, args: Namespace) -> Lexicon:
    phrases = (
        spark.read.schema(PHRASE_SCHEMA).parquet(args.phrases) if args.phrases else None
    )
    return Lexicon(
        spark.read.schema(LEXICON_SCHEMA).parquet(args.lexicon),
        SCORERS[args.scorer],
        phrases,
    )


def _gold_options(command: ArgumentParser) -> None:
    defaults = GoldSettings()
    command.add_argument("--refresh-interval", default=defaults.refresh_interval)
    command.add_argument(
        "--baseline-per", choices=("tick", "window"), default=defaults.baseline_per
    )


def _build_gold_settings(args: Namespace) -> GoldSettings:
    return GoldSettings(args.refresh_interval, baseline_per=args.baseline_per)


def _feed_options(command: ArgumentParser) -> None:
    command.add_argument("--input", required=True, help="the rows to send")
    command.add_argument(
        "--assets",
        required=True,
        help="the catalogue: a .json document or a Parquet table",
    )


def _load_assets(spark: SparkSession, args: Namespace) -> DataFrame:
    if args.assets.endswith(".json"):
        return read_asset_catalog(spark, args.assets)
    return spark.read.schema(ASSET_SCHEMA).parquet(args.assets)


def _run_options(command: ArgumentParser) -> None:
    command.add_argument(
        "--run-id",
        default=uuid4().hex,
        help="a message folder takes each run's messages once",
    )

"""Command-line interface with one subcommand per job."""

import json
import logging
from argparse import ArgumentParser, Namespace, RawTextHelpFormatter
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from carbon_strata.jobs import delivery, extract
from carbon_strata.jobs.analysis import AnalysisSettings, cluster_backlog
from carbon_strata.jobs.application import run_application
from carbon_strata.jobs.publish import publish_csv
from carbon_strata.jobs.scoring import score_profiles, train_model
from carbon_strata.operators.centres import current_model
from carbon_strata.operators.cleaning import FIRST_YEAR, LAST_YEAR
from carbon_strata.operators.features import FEATURES
from carbon_strata.operators.kmeans import DEFAULT_KMEANS, KMeansSettings
from carbon_strata.operators.profiles import (
    DEFAULT_RULES,
    PROFILE_MEANS,
    ProfileRules,
    profile_panel,
)
from carbon_strata.plans.catalog import named_queries
from carbon_strata.schemas import PANEL
from carbon_strata.session import build_session, materialize
from carbon_strata.sources.csv_files import read_csv
from carbon_strata.sources.results import COUNTRIES, DIGEST, ResultHistory
from carbon_strata.sources.stores import FolderStore, JdbcStore, Store
from carbon_strata.sources.topics import FolderTopic, KafkaTopic, Topic
from carbon_strata.streaming import ingest, monitoring, running, scoring
from carbon_strata.streaming.consumer import LIVE_INTERVAL, start_consumer

Command = Callable[[SparkSession, Namespace], DataFrame | None]

TABLE_STREAMS = {
    "ingest": ingest.start_ingest,
    "rejected-messages": ingest.start_quarantine,
    "drop-replays": ingest.start_drop_replays,
    "latest-values": ingest.start_latest_values,
    "cumulative-profiles": running.start_cumulative_profiles,
    "cumulative-clustering": running.start_cumulative_clustering,
    "yearly-totals": running.start_yearly_totals,
    "traffic-windows": monitoring.start_traffic_windows,
    "producer-sessions": monitoring.start_producer_sessions,
}

SCORING_STREAMS = {
    "fixed": scoring.start_assign_tiers,
    "drifting": scoring.start_incremental_centres,
}

_PATH_ARG_HELP = {
    "model": "folder of a saved tier model",
    "input": "CSV file, folder or pattern, or a .parquet table of CSV lines",
    "output": "folder for the result",
    "quarantine": "folder for malformed lines",
    "topic": "folder of message files, or kafka://host:port/name",
    "store": "folder of result tables, or a jdbc: URL",
    "checkpoint": "folder in which the stream keeps its progress",
    "work": "folder for the extract, the topic and the checkpoint",
}


def _options(path: Path | None) -> dict[str, str]:
    return json.loads(path.read_text()) if path else {}


def _build_topic(args: Namespace) -> Topic:
    if args.topic.startswith("kafka://"):
        servers, _, name = args.topic.removeprefix("kafka://").partition("/")
        return KafkaTopic(servers, name, _options(args.topic_options))
    return FolderTopic(args.topic, _options(args.topic_options))


def _store(spark: SparkSession, args: Namespace) -> Store:
    if args.store.startswith("jdbc:"):
        return JdbcStore(spark, args.store, _options(args.store_options))
    return FolderStore(spark, args.store)


def _build_analysis_settings(args: Namespace) -> AnalysisSettings:
    rules = ProfileRules(recent_from=args.recent_from, min_rows=args.min_rows)
    return AnalysisSettings(
        rules,
        tuple(args.features),
        KMeansSettings(args.k, args.seed),
        args.skip_failed_batches,
    )


def _extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract the seven panel columns from wide CSV input."""
    year_range = args.first_year, args.last_year
    return extract.extract_panel(
        spark, args.input, args.output, *year_range, args.keep_roll_ups
    ).summary()


def _audit_lines(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report how many lines the extraction drops from each CSV file, by reason."""
    return extract.audit_lines(spark, args.input, args.quarantine).orderBy(
        "file_name", "first_line_no"
    )


def _load_csv(spark: SparkSession, args: Namespace) -> DataFrame:
    """Load CSV input into a Parquet table with an inferred schema."""
    return extract.load_csv(spark, args.input, args.output).columns


def _merge_delivery(spark: SparkSession, args: Namespace) -> DataFrame:
    """Upsert a CSV delivery into a panel with one row per country and year."""
    table = delivery.panel_table(spark, args.output)
    delivery.merge_delivery(spark, table, args.input, args.quarantine)
    return table.read().groupBy("outcome").count()


def _publish(spark: SparkSession, args: Namespace) -> None:
    """Publish each CSV record as a JSON message."""
    publish_csv(spark, args.input, _build_topic(args), args.quarantine)


def _consume(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cluster every 15-second batch of a topic and store the results."""
    io_args = _build_topic(args), _store(spark, args), args.checkpoint
    job = start_consumer(
        *io_args,
        _build_analysis_settings(args),
        args.interval,
        keep_batches=args.keep_batches,
    )
    return job.finish().orderBy("batch_id", ascending=False)


def _cluster_backlog(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cluster a topic's entire backlog as one batch and store the results."""
    store = _store(spark, args)
    cluster_backlog(
        _build_topic(args), store, _build_analysis_settings(args), args.batch_id
    )
    return store.read(DIGEST, [args.batch_id]).orderBy("cluster", "place")


def _show_batch(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read the country rows of one batch without scanning the full history."""
    return ResultHistory(_store(spark, args)).read(COUNTRIES.stored, args.batch_id)


def _run(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the full pipeline: extract, publish, consume, cluster, store and report."""
    run_application(
        spark,
        args.input,
        args.work,
        _store(spark, args),
        _build_analysis_settings(args),
    )
    return spark.table("cluster_analysis")


def _stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the streaming query that updates the selected table."""
    return TABLE_STREAMS[args.table](
        _build_topic(args).subscribe(spark), args.output, args.interval
    ).finish()


def _score_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    """Assign tiers to incoming rows using the store's current centroids, either fixed or updated incrementally."""
    model = current_model(ResultHistory(_store(spark, args)).read(COUNTRIES.stored))
    return SCORING_STREAMS[args.centres](
        _build_topic(args).subscribe(spark), model, args.output, args.interval
    ).finish()


def _train(spark: SparkSession, args: Namespace) -> None:
    """Train and save a tier model on country profiles built from CSV input."""
    train_model(
        materialize(profile_panel(read_csv(spark, args.input).records(PANEL))),
        args.model,
    )


def _score(spark: SparkSession, args: Namespace) -> DataFrame:
    """Assign tiers to the countries in CSV input using a saved model."""
    return score_profiles(
        profile_panel(read_csv(spark, args.input).records(PANEL)), args.model
    )


def _publish_reports(spark: SparkSession, args: Namespace) -> None:
    """Rebuild a store's two report tables after rows were added outside this CLI."""
    ResultHistory(_store(spark, args)).publish_reports()


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL statement against a store's result tables and views."""
    ResultHistory(_store(spark, args)).register_views()
    return spark.sql(args.statement)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query against a directory containing the standard tables."""
    return named_queries()[args.name](spark, args.data_dir)


def _add_analysis_options(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--k", type=int, default=DEFAULT_KMEANS.k, help="number of tiers"
    )
    parser.add_argument("--seed", type=int, default=DEFAULT_KMEANS.seed)
    parser.add_argument(
        "--features", nargs="+", choices=PROFILE_MEANS, default=FEATURES
    )
    parser.add_argument(
        "--min-rows",
        type=int,
        default=DEFAULT_RULES.min_rows,
        help="rows that a country needs",
    )
    parser.add_argument(
        "--recent-from",
        type=int,
        default=DEFAULT_RULES.recent_from,
        help="first recent year",
    )
    parser.add_argument(
        "--skip-failed-batches",
        action="store_true",
        help="record a failed batch and go on",
    )


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand sets ``command`` to its handler."""
    parser = ArgumentParser(
        prog="carbon-strata",
        description="Profile, stream and tier yearly national emissions.",
    )
    parser.add_argument(
        "--master", help="Spark master; by default spark-submit decides"
    )
    parser.add_argument(
        "--show",
        type=int,
        default=50,
        metavar="ROWS",
        help="rows of the result to print",
    )
    parser.add_argument(
        "--save",
        metavar="FOLDER",
        help="write the whole result to a new Parquet folder instead",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, command: Command, *path_args: str) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name,
            help=command.__doc__,
            description=command.__doc__,
            formatter_class=RawTextHelpFormatter,
        )
        subparser.set_defaults(command=command)
        for path_arg in path_args:
            subparser.add_argument(path_arg, help=_PATH_ARG_HELP[path_arg])
            if path_arg in ("topic", "store"):
                subparser.add_argument(
                    f"--{path_arg}-options",
                    type=Path,
                    help="JSON file of connector options",
                )
        return subparser

    extract_parser = add_command("extract", _extract, "input", "output")
    extract_parser.add_argument("--first-year", type=int, default=FIRST_YEAR)
    extract_parser.add_argument("--last-year", type=int, default=LAST_YEAR)
    extract_parser.add_argument(
        "--keep-roll-ups", action="store_true", help="keep rows without a country code"
    )
    add_command("audit-lines", _audit_lines, "input", "quarantine")
    add_command("load-csv", _load_csv, "input", "output")
    add_command("merge-delivery", _merge_delivery, "input", "output", "quarantine")
    add_command("publish", _publish, "input", "topic", "quarantine")

    consume_parser = add_command("consume", _consume, "topic", "store", "checkpoint")
    _add_analysis_options(consume_parser)
    consume_parser.add_argument(
        "--keep-batches",
        type=int,
        help="refuse messages so many batches late, and buffer no more",
    )
    backlog_parser = add_command("cluster-backlog", _cluster_backlog, "topic", "store")
    _add_analysis_options(backlog_parser)
    backlog_parser.add_argument(
        "--batch-id", type=int, default=0, help="the id to store the results under"
    )
    add_command("show-batch", _show_batch, "store").add_argument("batch_id", type=int)
    _add_analysis_options(add_command("run", _run, "input", "work", "store"))
    stream_parser = add_command("stream", _stream, "topic", "output")
    stream_parser.add_argument("--table", choices=TABLE_STREAMS, required=True)
    score_stream_parser = add_command(
        "score-stream", _score_stream, "topic", "store", "output"
    )
    score_stream_parser.add_argument(
        "--centres", choices=SCORING_STREAMS, default="fixed"
    )
    for command_parser in (consume_parser, stream_parser, score_stream_parser):
        command_parser.add_argument(
            "--live",
            dest="interval",
            action="store_const",
            const=LIVE_INTERVAL,
            help="keep running until stopped",
        )

    add_command("train", _train, "input", "model")
    add_command("score", _score, "input", "model")
    add_command("publish-reports", _publish_reports, "store")
    add_command("sql", _sql, "store").add_argument("statement")
    queries = named_queries()
    query_parser = add_command("query", _query)
    query_help = "\n".join(
        f"{name}: {query_fn.__doc__}" for name, query_fn in queries.items()
    )
    query_parser.add_argument("name", choices=queries, metavar="name", help=query_help)
    query_parser.add_argument("data_dir")
    return parser


def run_command(spark: SparkSession, args: Namespace) -> None:
    """Run a parsed command and print or save its result."""
    result_df = args.command(spark, args)
    if result_df is not None and args.save:
        result_df.write.parquet(args.save)
    elif result_df is not None:
        result_df.show(args.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the command in its own Spark session."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("carbon_strata").setLevel(logging.INFO)
    with build_session(args.master) as spark:
        run_command(spark, args)

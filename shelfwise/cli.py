"""Command-line interface with one subcommand per job. Each prints a JSON run summary."""

import argparse
import inspect
import json
import logging
import signal
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from shelfwise.clustering import spark_ml
from shelfwise.clustering.kmeans import CLUSTER_COUNT
from shelfwise.functions.segments import RULES
from shelfwise.operators.requests import build_responses
from shelfwise.operators.snapshot_reports import require_snapshot_names
from shelfwise.plans import end_to_end, export, publishing, refresh, serving, training
from shelfwise.queries.by_name import QUERIES
from shelfwise.schema import REQUEST_SCHEMA, MissingColumnsError
from shelfwise.session import build_session
from shelfwise.sources.csv_files import stream_csv_files
from shelfwise.sources.models import ModelStore
from shelfwise.sources.snapshots import open_snapshots
from shelfwise.sources.storage import (
    Location,
    publish_table,
    get_published_path,
    new_scratch_path,
)
from shelfwise.sources.tables import stream_parquet
from shelfwise.sources.topics import (
    EARLIEST,
    LATEST,
    FolderTopic,
    InSourceOrder,
    Position,
    Topic,
    open_topic,
)
from shelfwise.streaming.batches import (
    BATCH_SIZE,
    CountBatcher,
    CountOrClockBatcher,
    HourlyBatcher,
)
from shelfwise.streaming.consumers import (
    BoundedConsumer,
    MilestoneError,
    MilestoneTrainer,
    SnapshotConsumer,
)
from shelfwise.streaming.job import ChangedSettingsError, StreamJob
from shelfwise.streaming.monitoring import (
    DailySegmentCounts,
    ProgressLog,
    RunningScaler,
    RunReport,
)
from shelfwise.streaming.scoring import (
    MessageScorer,
    OnlineKMeans,
    start_response_stream,
)
from shelfwise.streaming.upserts import LatestListings, UploadIngest

log = logging.getLogger(__name__)

Arguments = argparse.Namespace
Summary = dict[str, Any]

# Maps each `stream` subcommand to its job class and the settings it takes in addition to a topic and a folder.
_TOPIC_JOBS = {
    "count-batches": (CountBatcher, ["batch_size"]),
    "clock-batches": (CountOrClockBatcher, ["batch_size", "interval_seconds"]),
    "hourly-batches": (HourlyBatcher, []),
    "progress": (ProgressLog, []),
    "run-report": (RunReport, []),
    "segment-counts": (DailySegmentCounts, []),
    "running-scaler": (RunningScaler, []),
    "latest-listings": (LatestListings, []),
    "train": (MilestoneTrainer, ["expected_total"]),
    "score": (MessageScorer, ["model"]),
    "online-centers": (OnlineKMeans, ["model"]),
}


@contextmanager
def _graceful_shutdown() -> Iterator[threading.Event]:
    """Set a stop event on SIGINT or SIGTERM, so that a stream can flush instead of exiting mid-batch."""
    stop = threading.Event()
    old_handlers = {
        signum: signal.signal(signum, lambda *_: stop.set())
        for signum in (signal.SIGINT, signal.SIGTERM)
    }
    try:
        yield stop
    finally:
        for signum, handler in old_handlers.items():
            signal.signal(signum, handler)


def _run_streaming_job(job: StreamJob, poll_interval: float | None) -> Summary:
    with _graceful_shutdown() as stop:
        return job.run(poll_interval, interrupt_when=stop.is_set).runs()[-1]


def _validate_stream_input(spark: SparkSession, path: str, args: Arguments) -> str:
    """Require the input path to exist, unless ``--follow`` is set and the stream can wait for it to appear."""
    if args.follow is None and not Location(spark, path).exists():
        raise FileNotFoundError(f"{path} does not exist")
    return path


def _input_topic(spark: SparkSession, args: Arguments) -> Topic:
    topic = open_topic(spark, args.topic)
    if isinstance(topic, FolderTopic):
        _validate_stream_input(spark, topic.path, args)
    return InSourceOrder(topic) if args.source_order else topic


def _publish(spark: SparkSession, args: Arguments) -> Summary:
    """Clean CSV exports and publish every record as a JSON message."""
    staging_dir = args.staging or new_scratch_path(spark, "uploads")
    report = publishing.publish_exports(
        spark, args.source, open_topic(spark, args.topic), staging_dir, args.after
    )
    return {**vars(report), "staged_in": get_published_path(spark, staging_dir)}


def _backfill(spark: SparkSession, args: Arguments) -> Summary:
    """Publish a Parquet table of source rows."""
    source_df = spark.read.parquet(args.source)
    return vars(
        publishing.publish_listings(
            source_df, open_topic(spark, args.topic), args.after
        )
    )


def _ingest(spark: SparkSession, args: Arguments) -> Summary:
    """Incrementally ingest CSV files from a folder into a cleaned table."""
    files_df = stream_csv_files(spark, _validate_stream_input(spark, args.source, args))
    return _run_streaming_job(UploadIngest(spark, files_df, args.folder), args.follow)


def _consume(spark: SparkSession, args: Arguments) -> Summary:
    """Read the topic and write the three cumulative snapshots to FOLDER/snapshots."""
    topic = _input_topic(spark, args)
    if args.expected_total is None:
        consumer = SnapshotConsumer(spark, topic, args.folder, args.start)
    else:
        consumer = BoundedConsumer(
            spark, topic, args.folder, args.expected_total, args.start
        )
    run_summary = _run_streaming_job(consumer, args.follow)
    snapshot_paths = {
        name: folder.path for name, folder in consumer.snapshots.folders().items()
    }
    return run_summary | {"snapshots": consumer.summary, "folders": snapshot_paths}


def _stream(spark: SparkSession, args: Arguments) -> Summary:
    job_cls, setting_names = _TOPIC_JOBS[args.job]
    settings = {name: getattr(args, name) for name in setting_names}
    if "model" in settings:
        settings["model"] = ModelStore(spark, args.models).load(args.model)
    return _run_streaming_job(
        job_cls(
            spark, _input_topic(spark, args), args.folder, start=args.start, **settings
        ),
        args.follow,
    )


def _train(spark: SparkSession, args: Arguments) -> Summary:
    """Fit and save a model and its cluster statistics for every snapshot."""
    store = ModelStore(spark, args.models)
    outcomes = training.train_stored_snapshots(
        open_snapshots(spark, args.snapshots), store, args.clusters
    )
    failed = (outcome for outcome in outcomes if not outcome.model_saved)
    failures = {
        outcome.snapshot_name: outcome.error or outcome.status for outcome in failed
    }
    imputed_counts = {
        outcome.snapshot_name: outcome.missing_cells
        for outcome in outcomes
        if outcome.model_saved
    }
    return {
        "trained": training.saved_names(outcomes),
        "filled_cells": imputed_counts,
        "failures": failures,
    }


def _refresh(spark: SparkSession, args: Arguments) -> Summary:
    """Refit the models whose snapshots have changed, and mark as stale those that cannot be refitted."""
    snapshots = open_snapshots(spark, args.snapshots).read()
    store = ModelStore(spark, args.models)
    report_df = refresh.refresh_models(snapshots, store, args.clusters)
    outcomes = dict(report_df.select("snapshot_name", "outcome").collect())
    failures = {
        name: outcome
        for name, outcome in outcomes.items()
        if outcome in (refresh.STALE, refresh.NO_MODEL)
    }
    return {"outcomes": outcomes, "failures": failures}


def _export(spark: SparkSession, args: Arguments) -> Summary:
    """Fit one snapshot with Spark ML and save it as a PipelineModel."""
    snapshots = open_snapshots(spark, args.snapshots).read()
    if (
        clusters := export.export_snapshot_model(snapshots, args.snapshot, args.folder)
        .toArrow()
        .to_pylist()
    ):
        return {"model": spark_ml.saved_path(spark, args.folder), "clusters": clusters}
    return {"failures": {args.snapshot: "no rows to train on"}}


def _serve(spark: SparkSession, args: Arguments) -> Summary:
    """Process a Parquet table of clustering requests and write the responses."""
    if args.require_snapshots:
        require_snapshot_names(open_snapshots(spark, args.require_snapshots).headers())
    publish_table(
        build_responses(spark.read.schema(REQUEST_SCHEMA).parquet(args.requests)),
        args.folder,
    )
    return {"responses": get_published_path(spark, args.folder)}


def _cluster(spark: SparkSession, args: Arguments) -> Summary:
    """Process a single clustering request, reading its JSON body from a file."""
    request_df = spark.read.text(args.body, wholetext=True).agg(
        F.first("value").alias("request_body")
    )
    response = build_responses(
        request_df.withColumns(
            {"request_id": F.lit(0), "endpoint": F.lit(args.endpoint)}
        )
    ).first()
    body = json.loads(response["response_body"])
    return {
        "status": response["status"],
        "items" if response["status"] == 200 else "failures": body,
    }


def _serve_stream(spark: SparkSession, args: Arguments) -> Summary:
    """Stream clustering requests from a Parquet folder and process each exactly once."""
    requests_df = stream_parquet(
        spark, _validate_stream_input(spark, args.requests, args), REQUEST_SCHEMA
    )
    with _graceful_shutdown() as stop:
        query = start_response_stream(requests_df, args.folder, args.follow)
        while not query.awaitTermination(1):
            if stop.is_set():
                query.stop()
    return {"responses": f"{args.folder}/responses"}


def _score(spark: SparkSession, args: Arguments) -> Summary:
    """Assign the source rows in a Parquet table to clusters using a saved model."""
    model = ModelStore(spark, args.models).load(args.model)
    serving.score_listings(spark.read.parquet(args.source), model, args.folder)
    return {
        "scores": get_published_path(spark, args.folder),
        "model_run": model.run,
        "model_is_stale": model.is_stale,
    }


def _run_all(spark: SparkSession, args: Arguments) -> Summary:
    """Publish a Parquet table of source rows, consume it and train. Rerun to resume an interrupted run."""
    return {
        "clusters": end_to_end.run_pipeline(
            spark.read.parquet(args.source), args.folder
        )
        .toArrow()
        .to_pylist()
    }


def _query(spark: SparkSession, args: Arguments) -> Summary:
    """Run a predefined query on a data folder and write its result."""
    output_dir = args.output or new_scratch_path(spark, args.name)
    result_df = publish_table(QUERIES[args.name](spark, args.data_dir), output_dir)
    return {"rows": result_df.count(), "result": get_published_path(spark, output_dir)}


def _parse_position(text: str) -> Position:
    return text if text in (EARLIEST, LATEST) else int(text)


_ARGUMENTS: dict[str, dict[str, Any]] = {
    "source": {"help": "input file or folder"},
    "topic": {
        "help": "kafka://host:port/name, or a folder that stands in for the topic"
    },
    "folder": {"help": "output folder"},
    "snapshots": {
        "help": "the consumer's snapshot folder, or a folder of NAME.csv files"
    },
    "models": {"help": "model folder"},
    "requests": {"help": "Parquet file or folder of requests"},
    "endpoint": {"choices": [rule.name for rule in RULES]},
    "body": {"help": "file with a JSON array of items"},
    "name": {
        "choices": sorted(QUERIES),
        "metavar": "name",
        "help": "one of: %(choices)s",
    },
    "data_dir": {"help": "folder that holds the input tables"},
    "expected_total": {
        "type": int,
        "help": "number of messages that make up the whole topic",
    },
    "--expected-total": {
        "type": int,
        "help": "write interim snapshots, and stop after this many messages",
    },
    "--follow": {
        "nargs": "?",
        "type": float,
        "const": 30,
        "metavar": "SECONDS",
        "help": "keep looking for input until interrupted, by default every %(const)s seconds",
    },
    "--start": {
        "type": _parse_position,
        "default": EARLIEST,
        "help": "earliest (default), latest or an offset",
    },
    "--source-order": {
        "action": "store_true",
        "help": "order messages as they were sent instead of by offset",
    },
    "--after": {
        "type": int,
        "default": 0,
        "help": "number of records sent before, if this source continues them",
    },
    "--staging": {"help": "folder for the parsed uploads and what was set aside"},
    "--clusters": {
        "type": int,
        "default": CLUSTER_COUNT,
        "help": "default: %(default)s",
    },
    "--snapshot": {
        "default": "full",
        "help": "name of the snapshot (default: %(default)s)",
    },
    "--model": {
        "default": "full",
        "help": "name of the saved model (default: %(default)s)",
    },
    "--batch-size": {
        "type": int,
        "default": BATCH_SIZE,
        "help": "default: %(default)s",
    },
    "--interval-seconds": {
        "type": float,
        "default": 60,
        "help": "longest time a batch stays open (default: 60)",
    },
    "--require-snapshots": {
        "metavar": "FOLDER",
        "help": "refuse to start unless all three snapshots are there",
    },
    "--output": {
        "help": "result folder (default: a new one under spark.checkpoint.dir)"
    },
}

_TOPIC_ARGUMENTS = ("topic", "folder", "--start", "--follow", "--source-order")
_SETTING_ARGUMENTS = {
    "batch_size": ["--batch-size"],
    "interval_seconds": ["--interval-seconds"],
    "expected_total": ["expected_total"],
    "model": ["models", "--model"],
}


def _add_command(
    subparsers: Any,
    name: str,
    handler: Callable,
    arguments: Sequence[str],
    about: object = None,
) -> None:
    summary = inspect.getdoc(about or handler).splitlines()[0]
    command_parser = subparsers.add_parser(name, help=summary, description=summary)
    command_parser.set_defaults(run=handler)
    for argument in arguments:
        command_parser.add_argument(argument, **_ARGUMENTS[argument])


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="shelfwise", description="Segment product listings with Apache Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    _add_command(
        subparsers, "publish", _publish, ["source", "topic", "--staging", "--after"]
    )
    _add_command(subparsers, "backfill", _backfill, ["source", "topic", "--after"])
    _add_command(subparsers, "ingest", _ingest, ["source", "folder", "--follow"])
    _add_command(
        subparsers, "consume", _consume, [*_TOPIC_ARGUMENTS, "--expected-total"]
    )
    _add_command(subparsers, "train", _train, ["snapshots", "models", "--clusters"])
    _add_command(subparsers, "refresh", _refresh, ["snapshots", "models", "--clusters"])
    _add_command(subparsers, "export", _export, ["snapshots", "folder", "--snapshot"])
    _add_command(
        subparsers, "serve", _serve, ["requests", "folder", "--require-snapshots"]
    )
    _add_command(subparsers, "cluster", _cluster, ["endpoint", "body"])
    _add_command(
        subparsers, "answer", _serve_stream, ["requests", "folder", "--follow"]
    )
    _add_command(subparsers, "score", _score, ["source", "folder", "models", "--model"])
    _add_command(subparsers, "run-all", _run_all, ["source", "folder"])
    _add_command(subparsers, "query", _query, ["name", "data_dir", "--output"])
    stream_parser = subparsers.add_parser(
        "stream", help="Run another job on the topic."
    )
    job_subparsers = stream_parser.add_subparsers(
        required=True, dest="job", metavar="job"
    )
    for name, (job_cls, setting_names) in _TOPIC_JOBS.items():
        job_arguments = [
            argument
            for setting in setting_names
            for argument in _SETTING_ARGUMENTS[setting]
        ]
        _add_command(
            job_subparsers,
            name,
            _stream,
            [*_TOPIC_ARGUMENTS, *job_arguments],
            about=job_cls,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a subcommand. Return exit status 1 if an input is missing or any part of the job fails."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("shelfwise").setLevel(logging.INFO)
    try:
        summary = args.run(build_session(), args)
    except (
        AnalysisException,
        FileNotFoundError,
        MissingColumnsError,
        ChangedSettingsError,
        MilestoneError,
    ) as error:
        log.error("%s", error)
        return 1
    print(json.dumps(summary, indent=2))
    return 1 if summary.get("failures") else 0

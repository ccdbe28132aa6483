"""Spark jobs for bedside-monitor telemetry. Loads and retrainings are safe to repeat."""

import inspect
import json
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from wardlight.directory import all_queries
from wardlight.domain import MODALITIES
from wardlight.models.linear import LOGISTIC, MEAN, MODEL_KINDS
from wardlight.models.registry import ModelRegistry
from wardlight.operators import bedside, episodes
from wardlight.plans.alerts.periods import find_episodes_in_period, build_period_report
from wardlight.plans.dashboard.cell_export import export_cells
from wardlight.plans.ingest.jobs import ingest_dump, ingest_files
from wardlight.plans.monitoring.jobs import (
    SCORE_LAYOUT,
    retrain_on_drift,
    score_history,
)
from wardlight.plans.training.label_store import LabelStore
from wardlight.plans.training.retraining import retrain_from_paths
from wardlight.plans.warehouse.upkeep import compact_stores, rebuild_hot_stores
from wardlight.session import build_session
from wardlight.sources.catalog import get_configured_modalities, read_parquet
from wardlight.sources.history import Period, open_warehouse, read_period
from wardlight.sources.packet_files import read_packet_stream
from wardlight.sources.stores import Stores
from wardlight.sources.tables import Table
from wardlight.streaming.batches import StreamConfig
from wardlight.streaming.packets import (
    ALERT_LAYOUT,
    start_fever_alerts,
    start_ingest,
    start_scoring,
)
from wardlight.streaming.rollout import start_rollout
from wardlight.streaming.text import start_text_ingest

Command = Callable[[SparkSession, Namespace], None]


def _parse_timestamp(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


_OPTIONS = {
    "alerts": {"help": "folder of the alert table"},
    "balanced": {
        "action": "store_true",
        "help": "mix old and new training rows evenly",
    },
    "checkpoint": {"help": "shared folder for this stream's progress"},
    "data": {"help": "folder that holds one <table>.parquet per input table"},
    "dump": {"help": "text file, or folder of them, that lists packets newest first"},
    "exported-health": {"help": "Parquet export of a health log to take over"},
    "exported-hot": {"help": "Parquet export of a hot table to take over"},
    "format": {"choices": ["parquet", "orc", "json"], "default": "parquet"},
    "grace-minutes": {
        "type": float,
        "help": "delete what this run supersedes after so long",
    },
    "history": {"help": "Parquet table of long rows, such as <stores>/warehouse"},
    "hours": {"type": float, "help": "length of the period"},
    "interval": {
        "help": "such as '10 seconds'; without it, stop when the input is drained"
    },
    "kind": {"choices": list(MODEL_KINDS), "default": MEAN, "help": "line of models"},
    "label-store": {"help": "folder of the current labels and the rejected rows"},
    "labels": {"help": "Parquet files of delivered outcome labels"},
    "lines": {"help": "folder in which text files of bare JSON lines appear"},
    "max-batch-bytes": {
        "type": int,
        "help": "work off a backlog in batches of this size",
    },
    "name": {
        "choices": list(all_queries()),
        "metavar": "QUERY",
        "help": "see the list command",
    },
    "now": {"type": _parse_timestamp, "help": "ISO-8601 time to use as the clock"},
    "oldest-first": {
        "action": "store_true",
        "help": "the dump lists packets oldest first",
    },
    "output": {
        "help": "new folder to write Parquet to; without it, show the first rows"
    },
    "packets": {"help": "files with the columns seq, ts_ing and line"},
    "ranges": {"help": "Parquet table of modalities and valid ranges to use"},
    "registry": {"help": "folder of the model registry"},
    "rows": {"help": "folder in which Parquet files of long rows appear"},
    "run": {
        "help": "folder for this run's dataset, model and metrics; reuse it to retry"
    },
    "scores": {"help": "folder of the score table"},
    "sensor": {"action": "append", "help": "only this sensor; may be repeated"},
    "since": {
        "type": _parse_timestamp,
        "help": "first sample time of the period, in ISO-8601",
    },
    "stores": {"help": "folder of the hot table, health log, warehouse and quarantine"},
    "until": {"type": _parse_timestamp, "help": "end of the period, excluded"},
    "versions": {"help": "Parquet export of a model registry"},
}


def _write_or_show(df: DataFrame, output_path: str | None) -> None:
    if output_path:
        df.write.parquet(output_path)
    else:
        df.show(truncate=False)


def _print_json(payload: dict) -> None:
    print(json.dumps(payload, indent=2, default=str))


def _print_load_summary(samples_df: DataFrame | None) -> None:
    if samples_df is None:
        print("This load was stored before.")
    else:
        print(f"Stored {samples_df.count()} packets.")


def _period_from_args(args: Namespace) -> Period | None:
    if not (args.since or args.until):
        return None
    earliest, latest = (
        bound.replace(tzinfo=UTC) for bound in (datetime.min, datetime.max)
    )
    return Period(args.since or earliest, args.until or latest)


def _open_live_stores(spark: SparkSession, args: Namespace) -> Stores:
    grace_period = (
        None if args.grace_minutes is None else timedelta(minutes=args.grace_minutes)
    )
    return Stores(spark, args.stores, grace_period)


def _create_stores(spark: SparkSession, args: Namespace) -> None:
    """Create the stores that are missing, and optionally fill them from exports."""
    stores = Stores(spark, args.stores)
    if args.exported_hot:
        stores.import_hot(read_parquet(spark, args.exported_hot, "stream_data"))
    if args.exported_health:
        stores.import_health(read_parquet(spark, args.exported_health, "health_check"))


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Validate packet files and write them to the stores."""
    modalities = MODALITIES
    if args.ranges:
        modalities = get_configured_modalities(
            read_parquet(spark, args.ranges, "modality_ranges")
        )
    _print_load_summary(
        ingest_files(spark, args.packets, args.stores, args.format, modalities)
    )


def _ingest_dump(spark: SparkSession, args: Namespace) -> None:
    """Validate a raw text dump, oldest line first, and write it to the stores."""
    _print_load_summary(
        ingest_dump(spark, args.dump, args.stores, args.now, not args.oldest_first)
    )


def _stream_ingest(spark: SparkSession, args: Namespace) -> None:
    """Ingest packet files as they arrive in a directory."""
    packets_df = read_packet_stream(
        spark, args.packets, args.format, args.max_batch_bytes
    )
    config = StreamConfig(args.checkpoint, args.interval)
    start_ingest(packets_df, _open_live_stores(spark, args), config).awaitTermination()


def _stream_text(spark: SparkSession, args: Namespace) -> None:
    """Ingest raw JSON lines as they arrive, adding sequence numbers and ingestion timestamps."""
    config = StreamConfig(args.checkpoint, args.interval)
    start_text_ingest(
        args.lines, _open_live_stores(spark, args), config
    ).awaitTermination()


def _stream_score(spark: SparkSession, args: Namespace) -> None:
    """Score incoming packet files with the currently deployed model."""
    packets_df = read_packet_stream(
        spark, args.packets, args.format, args.max_batch_bytes
    )
    registry = ModelRegistry(spark, args.registry)
    score_table = Table(spark, args.scores, SCORE_LAYOUT)
    hot = Stores(spark, args.stores).hot.newest()
    config = StreamConfig(args.checkpoint, args.interval)
    start_scoring(packets_df, hot, registry, score_table, config).awaitTermination()


def _stream_rollout(spark: SparkSession, args: Namespace) -> None:
    """Score incoming long-format rows with the model deployed at each row's arrival time."""
    config = StreamConfig(args.checkpoint, args.interval)
    start_rollout(
        spark, args.rows, args.registry, args.scores, config
    ).awaitTermination()


def _stream_alerts(spark: SparkSession, args: Namespace) -> None:
    """Raise fever alerts from packet files as they arrive in a directory."""
    packets_df = read_packet_stream(
        spark, args.packets, args.format, args.max_batch_bytes
    )
    alert_table = Table(spark, args.alerts, ALERT_LAYOUT)
    hot = Stores(spark, args.stores).hot.newest()
    config = StreamConfig(args.checkpoint, args.interval)
    start_fever_alerts(packets_df, hot, alert_table, config).awaitTermination()


def _expire(spark: SparkSession, args: Namespace) -> None:
    """Expire old rows from both hot tables, and list the directories that can then be deleted."""
    stores = Stores(spark, args.stores)
    stores.expire((args.now or datetime.now(UTC)) - timedelta(hours=args.hours))
    for path in stores.superseded_folders():
        print(path)


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Compact each daily partition, and list the directories that can then be deleted."""
    for path in compact_stores(spark, args.stores).superseded_folders():
        print(path)


def _rebuild_hot(spark: SparkSession, args: Namespace) -> None:
    """Restore a lost hot table and health log from the warehouse."""
    rebuild_hot_stores(spark, args.history, args.stores)


def _export_cells(spark: SparkSession, args: Namespace) -> None:
    """Export both hot tables as keyed cells for a key-value store."""
    stores = Stores(spark, args.stores)
    export_cells(stores.hot.read(), stores.health.read(), args.output)


def _lookup_recent_vitals(spark: SparkSession, args: Namespace) -> None:
    """Look up the latest vitals in the hot table."""
    now = args.now or datetime.now(UTC)
    lookback = timedelta(hours=args.hours)
    hot_df = Stores(spark, args.stores).hot.read(since=now - lookback)
    _write_or_show(
        bedside.get_recent_rows(hot_df, lookback, args.sensor, now), args.output
    )


def _find_fevers(spark: SparkSession, args: Namespace) -> None:
    """Find the sustained fevers in a warehouse, or those that overlap a period."""
    if period := _period_from_args(args):
        episodes_df = find_episodes_in_period(
            open_warehouse(spark, args.history), period
        )
    else:
        episodes_df = episodes.sustained_episodes(
            read_parquet(spark, args.history, "vitals_history")
        )
    _write_or_show(bedside.filter_by_sensors(episodes_df, args.sensor), args.output)


def _period_report(spark: SparkSession, args: Namespace) -> None:
    """Report each sensor's data quality, risk and fevers for one period of the warehouse."""
    _write_or_show(
        build_period_report(
            spark, args.history, args.registry, _period_from_args(args)
        ),
        args.output,
    )


def _merge_labels(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of outcome labels into the table of current labels."""
    LabelStore(spark, args.label_store).merge(
        read_parquet(spark, args.labels, "shock_labels")
    )


def _create_registry(spark: SparkSession, args: Namespace) -> None:
    """Initialize a model registry from an export."""
    versions_df = read_parquet(spark, args.versions, "model_versions")
    ModelRegistry(spark, args.registry).import_versions(versions_df)


def _retrain(spark: SparkSession, args: Namespace) -> None:
    """Retrain the deployed model, and promote the new one if it is better."""
    paths = args.history, args.labels, args.registry, args.run
    _print_json(retrain_from_paths(spark, *paths, args.kind, args.balanced).report())


def _retrain_on_drift(spark: SparkSession, args: Namespace) -> None:
    """Measure drift, and retrain only if it is detected."""
    history_df = read_parquet(spark, args.history, "vitals_history")
    labels_df = read_parquet(spark, args.labels, "shock_labels")
    registry = ModelRegistry(spark, args.registry)
    drift, training_run = retrain_on_drift(
        history_df, labels_df, registry, args.run, args.kind
    )
    _print_json({"drift": drift, "retraining": training_run and training_run.report()})


def _score(spark: SparkSession, args: Namespace) -> None:
    """Incrementally score the warehouse, or one period of it, with the deployed logistic model."""
    if period := _period_from_args(args):
        history_df = read_period(open_warehouse(spark, args.history), period)
    else:
        history_df = read_parquet(spark, args.history, "vitals_history")
    score_history(
        history_df, ModelRegistry(spark, args.registry).deployed(LOGISTIC), args.scores
    )


def _run_query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query on a data directory."""
    _write_or_show(all_queries()[args.name](spark, args.data), args.output)


# Command name -> (handler, required options, optional options).
_COMMANDS: dict[str, tuple[Command, str, str]] = {
    "create-stores": (_create_stores, "stores", "exported-hot exported-health"),
    "ingest": (_ingest, "packets stores", "format ranges"),
    "ingest-dump": (_ingest_dump, "dump stores", "now oldest-first"),
    "stream-ingest": (
        _stream_ingest,
        "packets stores checkpoint",
        "format interval max-batch-bytes grace-minutes",
    ),
    "stream-text": (_stream_text, "lines stores checkpoint", "interval grace-minutes"),
    "stream-score": (
        _stream_score,
        "packets stores registry scores checkpoint",
        "format interval max-batch-bytes",
    ),
    "stream-rollout": (_stream_rollout, "rows registry scores checkpoint", "interval"),
    "stream-alerts": (
        _stream_alerts,
        "packets stores alerts checkpoint",
        "format interval max-batch-bytes",
    ),
    "expire": (_expire, "stores hours", "now"),
    "compact": (_compact, "stores", ""),
    "rebuild-hot": (_rebuild_hot, "history stores", ""),
    "export-cells": (_export_cells, "stores output", ""),
    "recent": (_lookup_recent_vitals, "stores hours", "sensor now output"),
    "fevers": (_find_fevers, "history", "since until sensor output"),
    "period-report": (_period_report, "history registry since until", "output"),
    "merge-labels": (_merge_labels, "labels label-store", ""),
    "create-registry": (_create_registry, "registry versions", ""),
    "retrain": (_retrain, "history labels registry run", "kind balanced"),
    "retrain-on-drift": (_retrain_on_drift, "history labels registry run", "kind"),
    "score": (_score, "history registry scores", "since until"),
    "query": (_run_query, "name data", "output"),
}


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wardlight", description=__doc__)
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting",
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for name, (handler, required, optional) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in required.split():
            subparser.add_argument(f"--{option}", required=True, **_OPTIONS[option])
        for option in optional.split():
            subparser.add_argument(f"--{option}", **_OPTIONS[option])
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command given in ``argv``, which defaults to the command-line arguments."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
    else:
        handler, _, _ = _COMMANDS[args.command]
        spark_conf = dict(setting.split("=", 1) for setting in args.conf)
        handler(SparkSession.getActiveSession() or build_session(spark_conf), args)

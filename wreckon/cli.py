"""Command-line interface with one subcommand per job, each writing to a result store."""

from __future__ import annotations

import argparse
import json
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wreckon.functions.reports import MAINLAND_BOUNDS
from wreckon.geo.dbscan import MIN_SAMPLES
from wreckon.geo.heat import MAP_POINTS
from wreckon.geo.neighborhoods import RADIUS_KM
from wreckon.geo.reclustering import SpotRule
from wreckon.ml.baselines import ForestSettings
from wreckon.ml.boosting import BoostingSettings
from wreckon.ml.inputs import DAY_NIGHT_CATEGORIES
from wreckon.ml.model_table import load_model
from wreckon.ml.trees import BoostedModel
from wreckon.operators.columns import nan_to_null
from wreckon.operators.sampling import take_first_reports
from wreckon.operators.selections import Selection, selections_to_table
from wreckon.plans import hotspots, merge, training
from wreckon.plans.analysis import run_analysis
from wreckon.plans.cleaning import run_cleaning
from wreckon.plans.dashboard import PREPARED_TABLE_NAME, run_dashboard, run_preparation
from wreckon.plans.explanation import run_explanation, run_scoring
from wreckon.plans.exploration import run_exploration
from wreckon.plans.ingest import REPORTS_TABLE, run_ingest
from wreckon.plans.maps import run_maps
from wreckon.plans.risk import run_risk
from wreckon.plans.settings import JobSettings
from wreckon.plans.study import run_study
from wreckon.runtime import build_session
from wreckon.sources.csv_records import MalformedCsvError
from wreckon.sources.csv_reports import LINEAGE_COLUMNS
from wreckon.sources.store import TableNotPublishedError, ResultStore
from wreckon.streaming.figures import count_by_day, match_arrivals, track_selections
from wreckon.streaming.models import monitor_model, score_arrivals
from wreckon.streaming.reports import clean_arrivals, ingest_deliveries, keep_latest
from wreckon.streaming.runner import StreamJob, read_feed_stream

Command = Callable[[ResultStore, Namespace], StreamJob | None]

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}

_OPTIONS = {
    "csv": {"help": "a headed CSV file, or a folder of them"},
    "reports": {"help": "a Parquet table of reports, or the store that 'ingest' wrote"},
    "prepared": {"help": "the store that 'prepare' or 'stream-ingest' wrote"},
    "feed": {"help": "a folder of Parquet files with new and corrected reports"},
    "model": {"help": "a Parquet table of trees, or the store that 'train' wrote"},
    "store": {"help": "the output folder"},
    "table": {"nargs": "?", "help": "a table of the store"},
    "--first-rows": {
        "type": int,
        "help": "use only this many reports, the first in load order",
    },
    "--keep-row-ids": {
        "action": "store_true",
        "help": "take row_id from the files, as an export has it",
    },
    "--mainland": {
        "action": "store_true",
        "help": "keep only reports inside the mainland box",
    },
    "--map-points": {
        "type": int,
        "default": MAP_POINTS,
        "help": "size of the heat-map sample",
    },
    "--radius-km": {
        "type": float,
        "default": RADIUS_KM,
        "help": "reach of a neighborhood",
    },
    "--min-samples": {
        "type": int,
        "default": MIN_SAMPLES,
        "help": "reports in reach that make a core point",
    },
    "--boost-rounds": {
        "type": int,
        "default": BoostingSettings.rounds,
        "help": "trees per severity class",
    },
    "--max-depth": {
        "type": int,
        "default": BoostingSettings.max_depth,
        "help": "depth of the boosted trees",
    },
    "--forest-rows": {
        "type": int,
        "default": ForestSettings.max_rows,
        "help": "sample size; by default all rows",
    },
    "--test-share": {
        "type": float,
        "default": JobSettings.test_share,
        "help": "share of rows held out for testing",
    },
    "--top-list": {
        "type": int,
        "default": JobSettings.top_list,
        "help": "states, cities and conditions to list",
    },
    "--top-features": {
        "type": int,
        "default": JobSettings.top_features,
        "help": "features to rank",
    },
    "--saved": {"help": "a Parquet table of saved selections"},
    "--select": {
        "action": "append",
        "type": json.loads,
        "metavar": "JSON",
        "help": """a selection such as '{"severity_lo": 3, "year_list": [2022]}'; may be repeated""",
    },
    "--every": {
        "help": "keep running and look for input this often, such as '1 minute'"
    },
    "--rows": {"type": int, "default": 20, "help": "rows to print"},
    "--to-csv": {"help": "write the whole table to this new folder as headed CSV"},
}
_TRAINING_OPTIONS = ("--boost-rounds", "--max-depth", "--test-share", "--top-features")
_CLUSTERING_OPTIONS = ("--radius-km", "--min-samples")
_SELECTION_OPTIONS = ("--saved", "--select")


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[name] = command, options
        return command

    return register


def _read_input_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read ``table_name`` if ``path`` is a result store; otherwise read ``path`` as Parquet."""
    source = ResultStore(spark, path)
    return nan_to_null(
        source.read(table_name) if source.commits else spark.read.parquet(path)
    )


def _load_reports(store: ResultStore, args: Namespace) -> DataFrame:
    reports = _read_input_table(store.spark, args.reports, REPORTS_TABLE).drop(
        *LINEAGE_COLUMNS
    )
    return take_first_reports(reports, getattr(args, "first_rows", None))


def _build_settings(args: Namespace) -> JobSettings:
    """Build job settings from a training command's arguments, using defaults for options it does not expose."""
    return JobSettings(
        BoostingSettings(rounds=args.boost_rounds, max_depth=args.max_depth),
        ForestSettings(max_rows=getattr(args, "forest_rows", ForestSettings.max_rows)),
        args.test_share,
        getattr(args, "top_list", JobSettings.top_list),
        args.top_features,
    )


def _load_model(
    store: ResultStore, args: Namespace
) -> tuple[BoostedModel, Sequence[str]]:
    """Load a saved model and its category values. A standalone tree table is assumed to use all features."""
    source = ResultStore(store.spark, args.model)
    if source.commits:
        return training.read_trained_model(source.latest)
    return load_model(store.spark.read.parquet(args.model)), DAY_NIGHT_CATEGORIES


def _resolve_selections(store: ResultStore, args: Namespace) -> DataFrame:
    """Return the selections from ``--saved`` or ``--select``, defaulting to one unfiltered selection."""
    if args.saved and args.select:
        raise SystemExit("Give either --saved or --select.")
    if args.saved:
        return store.spark.read.parquet(args.saved)
    specs = enumerate(args.select or [{}], start=1)
    return selections_to_table(
        store.spark, [Selection(**{"filter_id": n, **fields}) for n, fields in specs]
    )


@_register_command(
    "analysis", "csv", "store", "--first-rows", "--top-list", *_TRAINING_OPTIONS
)
def _run_analysis(store: ResultStore, args: Namespace) -> None:
    """Build panels, maps, a boosted model and its explanation from CSV files."""
    run_analysis(args.csv, store, _build_settings(args), args.first_rows)


@_register_command(
    "study",
    "reports",
    "store",
    "--first-rows",
    "--top-list",
    *_TRAINING_OPTIONS,
    "--forest-rows",
)
def _run_study(store: ResultStore, args: Namespace) -> None:
    """Profile, clean, explore, cluster, compare three models and explain the boosted one."""
    run_study(_load_reports(store, args), store, _build_settings(args))


@_register_command("ingest", "csv", "store", "--keep-row-ids")
def _ingest(store: ResultStore, args: Namespace) -> None:
    """Load CSV files into one typed table and quarantine malformed records."""
    run_ingest(args.csv, store, args.keep_row_ids)


@_register_command("clean", "reports", "store", "--first-rows", "--mainland")
def _clean(store: ResultStore, args: Namespace) -> None:
    """Parse timestamps, drop unused columns, impute missing values and deduplicate."""
    run_cleaning(
        _load_reports(store, args), store, MAINLAND_BOUNDS if args.mainland else None
    )


@_register_command("explore", "reports", "store", "--first-rows", "--top-list")
def _explore(store: ResultStore, args: Namespace) -> None:
    """Clean the reports and write the source table for each exploration chart."""
    run_exploration(_load_reports(store, args), store, args.top_list)


@_register_command(
    "maps", "reports", "store", "--first-rows", "--map-points", *_CLUSTERING_OPTIONS
)
def _build_maps(store: ResultStore, args: Namespace) -> None:
    """Clean the reports and write the heat-map sample and the black spots."""
    run_maps(
        _load_reports(store, args),
        store,
        args.map_points,
        args.radius_km,
        args.min_samples,
    )


@_register_command("train", "reports", "store", "--first-rows", *_TRAINING_OPTIONS)
def _train(store: ResultStore, args: Namespace) -> None:
    """Clean the reports, then train and evaluate the boosted severity model."""
    training.run_training(_load_reports(store, args), store, _build_settings(args))


@_register_command(
    "compare", "reports", "store", "--first-rows", *_TRAINING_OPTIONS, "--forest-rows"
)
def _compare(store: ResultStore, args: Namespace) -> None:
    """Compare the linear, forest and boosted models on the same train/test split."""
    training.run_comparison(_load_reports(store, args), store, _build_settings(args))


@_register_command("score", "reports", "model", "store", "--first-rows")
def _score(store: ResultStore, args: Namespace) -> None:
    """Predict the severity of every complete report with a saved model."""
    model, categories = _load_model(store, args)
    run_scoring(_load_reports(store, args), model, store, categories)


@_register_command(
    "explain", "reports", "model", "store", "--first-rows", "--top-features"
)
def _explain(store: ResultStore, args: Namespace) -> None:
    """Write a saved model's Shapley values and feature ranking."""
    model, categories = _load_model(store, args)
    run_explanation(
        _load_reports(store, args), model, store, categories, args.top_features
    )


@_register_command(
    "risk", "reports", "model", "store", "--first-rows", *_CLUSTERING_OPTIONS
)
def _assess_risk(store: ResultStore, args: Namespace) -> None:
    """Compare each black spot's observed accident counts by severity with a saved model's expected counts."""
    model, categories = _load_model(store, args)
    run_risk(
        _load_reports(store, args),
        model,
        store,
        categories,
        args.radius_km,
        args.min_samples,
    )


@_register_command("prepare", "reports", "store", "--first-rows")
def _prepare(store: ResultStore, args: Namespace) -> None:
    """Write the prepared table that the dashboard queries."""
    run_preparation(_load_reports(store, args), store)


@_register_command("dashboard", "prepared", "store", *_SELECTION_OPTIONS)
def _build_dashboard(store: ResultStore, args: Namespace) -> None:
    """Write every dashboard panel for one or more selections."""
    run_dashboard(
        _read_input_table(store.spark, args.prepared, PREPARED_TABLE_NAME),
        _resolve_selections(store, args),
        store,
    )


@_register_command("merge", "reports", "feed", "store")
def _merge(store: ResultStore, args: Namespace) -> None:
    """Merge the feed into the stored accident table, initializing it from the reports on the first run."""
    if merge.ACCIDENTS_TABLE not in store.tables():
        merge.load_accidents(_load_reports(store, args), store)
    merge.merge_messages(nan_to_null(store.spark.read.parquet(args.feed)), store)


@_register_command("refresh-counts", "reports", "feed", "store")
def _refresh_counts(store: ResultStore, args: Namespace) -> None:
    """Update stored counts by year, state and severity, initializing them from the reports on the first run."""
    if merge.COUNTS_TABLE not in store.tables():
        merge.load_counts(_load_reports(store, args), store)
    merge.refresh_counts(store.spark.read.parquet(args.feed), store)


@_register_command("refresh-hotspots", "reports", "feed", "store", *_CLUSTERING_OPTIONS)
def _refresh_hotspots(store: ResultStore, args: Namespace) -> None:
    """Update stored black spots. The first run clusters the reports with the given settings."""
    if hotspots.BLACK_SPOTS_TABLE not in store.tables():
        hotspots.load_black_spots(
            _load_reports(store, args),
            store,
            SpotRule(args.radius_km, args.min_samples),
        )
    hotspots.refresh_black_spots(
        nan_to_null(store.spark.read.parquet(args.feed)), store
    )


@_register_command("stream-ingest", "csv", "store", "--every")
def _stream_ingest(store: ResultStore, args: Namespace) -> StreamJob:
    """Append incoming CSV files from a folder to a prepared table, either new or written by 'prepare'."""
    return ingest_deliveries(args.csv, store)


@_register_command("stream-latest", "feed", "store", "--every")
def _stream_latest(store: ResultStore, args: Namespace) -> StreamJob:
    """Keep the latest version of every accident."""
    return keep_latest(read_feed_stream(store.spark, args.feed), store)


@_register_command("stream-clean", "feed", "reports", "store", "--every")
def _stream_clean(store: ResultStore, args: Namespace) -> StreamJob:
    """Clean incoming reports with imputation values fitted on the stored reports."""
    return clean_arrivals(
        read_feed_stream(store.spark, args.feed), _load_reports(store, args), store
    )


@_register_command("stream-headlines", "feed", "store", *_SELECTION_OPTIONS, "--every")
def _stream_headlines(store: ResultStore, args: Namespace) -> StreamJob:
    """Keep each selection's headline metrics up to date."""
    return track_selections(
        read_feed_stream(store.spark, args.feed),
        _resolve_selections(store, args),
        store,
    )


@_register_command("stream-daily", "feed", "store", "--every")
def _stream_daily(store: ResultStore, args: Namespace) -> StreamJob:
    """Maintain counts by state and event date."""
    return count_by_day(read_feed_stream(store.spark, args.feed), store)


@_register_command(
    "stream-matches", "feed", "reports", "store", *_CLUSTERING_OPTIONS, "--every"
)
def _stream_matches(store: ResultStore, args: Namespace) -> StreamJob:
    """Match each incoming report against the black spots found in the stored reports."""
    feed = read_feed_stream(store.spark, args.feed)
    return match_arrivals(
        feed, _load_reports(store, args), store, args.radius_km, args.min_samples
    )


@_register_command("stream-scores", "feed", "model", "store", "--every")
def _stream_scores(store: ResultStore, args: Namespace) -> StreamJob:
    """Predict the severity of each incoming report."""
    model, categories = _load_model(store, args)
    return score_arrivals(
        read_feed_stream(store.spark, args.feed), model, store, categories
    )


@_register_command("stream-monitor", "feed", "model", "store", "--every")
def _stream_monitor(store: ResultStore, args: Namespace) -> StreamJob:
    """Track a saved model's daily performance on incoming reports."""
    model, categories = _load_model(store, args)
    return monitor_model(
        read_feed_stream(store.spark, args.feed), model, store, categories
    )


@_register_command("show", "store", "table", "--rows", "--to-csv")
def _show(store: ResultStore, args: Namespace) -> None:
    """List the tables of a store, or print or export one."""
    if args.table is None:
        print(
            f"{store.folder.path}/{store.latest.name}",
            *sorted(store.tables()),
            sep="\n  ",
        )
    elif args.to_csv:
        whitespace_options = {
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }
        store.read(args.table).write.csv(
            args.to_csv, header=True, escape='"', **whitespace_options
        )
    else:
        store.read(args.table).show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wreckon", description="Road-accident analytics on Spark."
    )
    subcommands = parser.add_subparsers(dest="name", required=True, metavar="command")
    for name, (command, options) in _COMMANDS.items():
        subcommand = subcommands.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subcommand.set_defaults(command=command)
        for option in options:
            subcommand.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command. A streaming job stops after processing all available input, unless ``--every`` is set."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("wreckon").setLevel(logging.INFO)
    try:
        stream = args.command(
            ResultStore(build_session(f"wreckon {args.name}"), args.store), args
        )
    except (TableNotPublishedError, MalformedCsvError) as exc:
        raise SystemExit(str(exc)) from exc
    if stream and args.every:
        stream.start(args.every).awaitTermination()
    elif stream:
        stream.catch_up()

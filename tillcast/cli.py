"""Command-line interface: `python -m tillcast <command> ...` or `spark-submit tillcast/__main__.py <command> ...`.

An input can be a CSV or Parquet file or directory, the output of a load or merge command, or `table:<name>`.
Commands that return a DataFrame publish the full result as a table and print a preview.
"""

import argparse
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.exceptions import InputError
from tillcast.functions.scales import TARGET_SCALES
from tillcast.functions.text import COMMON_DATE_FORMATS, STRICT_DATE_FORMATS
from tillcast.jobs import experiments, ingest, prepare, retention, score, train, update
from tillcast.jobs.backfill import Backfill, compute_monthly_totals
from tillcast.jobs.inputs import open_days, open_csv_source, open_stores, open_table
from tillcast.models.boosting import COLUMN_SAMPLING_MODES, TRAINERS, BoostingSettings
from tillcast.models.forecaster import load_forecaster
from tillcast.plans.features import FeaturePlan
from tillcast.session import build_session
from tillcast.sources import files
from tillcast.sources.scratch import Workspace, checkpointed, new_scratch_path
from tillcast.sources.tables import write_table
from tillcast.sources.versions import Versions
from tillcast.streaming.ingest import FileIngestStream
from tillcast.streaming.monitors import FootfallMonitor, WeeklyErrorMonitor
from tillcast.streaming.reports import (
    MissingValueMonitor,
    LatestReportStream,
    ReportScoringStream,
)
from tillcast.streaming.runner import read_parquet_stream

Arguments = argparse.Namespace
Handler = Callable[[SparkSession, Arguments], DataFrame | None]

PREVIEW_ROWS = 50
# Positional arguments that may point to daily sales CSVs and therefore need the --dates option.
_DATED_INPUT_ARGS = {"history", "holdout", "days", "planned", "day_files"}
_SETTING_OPTIONS = {
    "rounds": {"type": int, "help": "the most trees to grow"},
    "patience": {
        "type": int,
        "help": "stop after this many rounds without a lower validation error",
    },
    "depth": {"type": int, "help": "the depth of each tree"},
    "rate": {"type": float, "help": "the learning rate"},
    "target_scale": {
        "choices": list(TARGET_SCALES),
        "help": "the scale to learn sales on",
    },
    "column_draw": {
        "choices": COLUMN_SAMPLING_MODES,
        "help": "draw the column sample for each split or once for each tree",
    },
}
_PLAN_OPTIONS = {
    "plan": {"help": "a JSON file with the feature plan"},
    "without_customers": {
        "action": "store_true",
        "help": "leave out same-day footfall, as forecasts must",
    },
}
_SCORING_OPTIONS = {
    "refit": {
        "action": "store_true",
        "help": "take fill values and store shares from the scored rows",
    },
    "enriched_stores": {
        "help": "an enriched store CSV to use in place of the saved stores"
    },
}
_STREAM_OPTIONS = {
    "every": {"help": "keep running, with a batch this often, such as '1 minute'"}
}
_REPORT_OPTION = {
    "help": "where to publish the reported rows (default: <output>/report, or scratch space)"
}
_DATES_OPTION = {
    "nargs": "+",
    "default": STRICT_DATE_FORMATS,
    "metavar": "SPELLING",
    "help": f"how CSV files spell dates: {', '.join(STRICT_DATE_FORMATS + COMMON_DATE_FORMATS)} or a pattern such as dd.MM.yyyy",
}

logger = logging.getLogger(__name__)
parser = argparse.ArgumentParser(
    prog="tillcast", description="Daily store sales forecasting on Spark."
)
_commands = parser.add_subparsers(dest="command", required=True, metavar="command")


def command(
    name: str, positional_args: str, **options: dict
) -> Callable[[Handler], Handler]:
    """Register a subcommand with its positional arguments and options. The handler's docstring is the help text."""

    def register(handler: Handler) -> Handler:
        subparser = _commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for arg_name in positional_args.split():
            subparser.add_argument(arg_name)
        common_options = (
            {"dates": _DATES_OPTION}
            if _DATED_INPUT_ARGS & set(positional_args.split())
            else {}
        )
        if handler.__annotations__["return"] is not None:
            common_options["report"] = _REPORT_OPTION
        for option, kwargs in (common_options | options).items():
            subparser.add_argument(f"--{option.replace('_', '-')}", **kwargs)
        subparser.set_defaults(handler=handler)
        return handler

    return register


def _training_options(default: str) -> dict[str, dict]:
    trainer_option = {
        "choices": list(TRAINERS),
        "default": default,
        "help": f"the preset (default: {default})",
    }
    return {"trainer": trainer_option, **_SETTING_OPTIONS, **_PLAN_OPTIONS}


def _settings(args: Arguments) -> BoostingSettings:
    overrides = {
        name: getattr(args, name)
        for name in _SETTING_OPTIONS
        if getattr(args, name) is not None
    }
    return replace(TRAINERS[args.trainer], **overrides)


def _load_feature_plan(spark: SparkSession, args: Arguments) -> FeaturePlan:
    plan = (
        FeaturePlan.from_config(files.read_json(spark, args.plan))
        if args.plan
        else FeaturePlan()
    )
    return plan.without("customers") if args.without_customers else plan


def _build_scoring_options(
    spark: SparkSession, args: Arguments
) -> score.ScoringOptions:
    stores = (
        prepare.read_enriched_stores(spark, args.enriched_stores)
        if args.enriched_stores
        else None
    )
    return score.ScoringOptions(args.refit, stores)


def _load_history_and_stores(
    spark: SparkSession, args: Arguments
) -> tuple[DataFrame, DataFrame]:
    return open_days(spark, args.history, args.dates), open_stores(spark, args.stores)


@command(
    "train",
    "history stores model_dir",
    holdout={
        "help": "afterwards, load the saved forecaster and measure it on these days"
    },
    by_round={"action": "store_true", "help": "report the errors of every round"},
    **_training_options("plain"),
)
def _train(spark: SparkSession, args: Arguments) -> DataFrame:
    """Train a forecaster and publish it to the model directory."""
    inputs = _load_history_and_stores(spark, args)
    train_config = (_settings(args), _load_feature_plan(spark, args))
    if args.holdout:
        return train.train_and_evaluate(
            *inputs,
            open_days(spark, args.holdout, args.dates),
            args.model_dir,
            *train_config,
        )
    run = train.train(*inputs, args.model_dir, *train_config)
    return run.rounds() if args.by_round else run.summary()


@command(
    "train-from-csv", "day_files store_files model_dir", **_training_options("plain")
)
def _train_from_csv(spark: SparkSession, args: Arguments) -> DataFrame:
    """Load raw sales and store CSV files, quarantine malformed lines, and train on the valid records."""
    csv_sources = open_csv_source(spark, args.day_files), open_csv_source(
        spark, args.store_files
    )
    return train.train_from_files(
        spark,
        *csv_sources,
        args.model_dir,
        _settings(args),
        _load_feature_plan(spark, args),
        args.dates,
    )


@command("tune", "history stores model_dir", **_PLAN_OPTIONS)
def _tune(spark: SparkSession, args: Arguments) -> DataFrame:
    """Grid-search two target scales and two learning rates, and publish the best forecaster."""
    return train.tune(
        *_load_history_and_stores(spark, args),
        args.model_dir,
        plan=_load_feature_plan(spark, args),
    )


@command(
    "retrain",
    "history reports stores holdout model_dir",
    **_training_options("compact"),
)
def _retrain(spark: SparkSession, args: Arguments) -> DataFrame:
    """Retrain with new reports, and replace the serving forecaster only if the holdout error improves."""
    history, stores = _load_history_and_stores(spark, args)
    reports = open_table(spark, args.reports)
    holdout = open_days(spark, args.holdout, args.dates)
    return train.retrain(
        history,
        reports,
        stores,
        holdout,
        args.model_dir,
        _settings(args),
        _load_feature_plan(spark, args),
    )


@command(
    "backtest",
    "history stores",
    cuts={"nargs": "+", "type": date.fromisoformat, "required": True},
)
def _backtest(spark: SparkSession, args: Arguments) -> DataFrame:
    """For each cutoff date, train on earlier data and evaluate on the following month."""
    return experiments.backtest(*_load_history_and_stores(spark, args), args.cuts)


@command("evaluate", "holdout model_dir", **_SCORING_OPTIONS)
def _evaluate(spark: SparkSession, args: Arguments) -> DataFrame:
    """Compute the serving forecaster's RMSPE on labeled holdout data."""
    return score.evaluate(
        open_days(spark, args.holdout, args.dates),
        args.model_dir,
        _build_scoring_options(spark, args),
    )


@command("predict", "days model_dir output", **_SCORING_OPTIONS)
def _predict(spark: SparkSession, args: Arguments) -> None:
    """Write the serving forecaster's prediction for every row that it can score."""
    days = open_days(spark, args.days, args.dates)
    score.write_predictions(
        days, args.model_dir, args.output, _build_scoring_options(spark, args)
    )


@command("explain", "days model_dir output", **_SCORING_OPTIONS)
def _explain(spark: SparkSession, args: Arguments) -> None:
    """Write each prediction as a base value plus feature contributions. Requires the identity target scale."""
    days = open_days(spark, args.days, args.dates)
    score.write_explanations(
        days, args.model_dir, args.output, _build_scoring_options(spark, args)
    )


@command("export-trees", "model_dir output")
def _export_trees(spark: SparkSession, args: Arguments) -> None:
    """Export the serving forecaster's tree splits and leaves as a flat table."""
    score.export_trees(spark, args.model_dir, args.output)


@command("update-stores", "stores footfall model_dir")
def _update_stores(spark: SparkSession, args: Arguments) -> None:
    """Let the serving forecaster score from the outputs of merge-revisions and refresh-footfall."""
    score.update_stores(
        args.model_dir,
        open_stores(spark, args.stores),
        open_table(spark, args.footfall),
    )


@command("forecast", "planned model_dir output", **_SCORING_OPTIONS)
def _forecast(spark: SparkSession, args: Arguments) -> None:
    """Write forecasts for coming days, with a forecaster trained --without-customers."""
    planned_days = open_days(spark, args.planned, args.dates)
    score.write_forecasts(
        planned_days, args.model_dir, args.output, _build_scoring_options(spark, args)
    )


@command("check-days", "day_files")
def _check_days(spark: SparkSession, args: Arguments) -> DataFrame:
    """Report sales files with missing columns or malformed lines."""
    validation_df = ingest.check_day_files(
        spark, open_csv_source(spark, args.day_files), args.dates
    )
    return validation_df.filter(
        "n_accepted < n_lines OR missing_columns != ''"
    ).orderBy("file_id")


@command(
    "load-days",
    "day_files output",
    strict={"action": "store_true", "help": "stop at a malformed date"},
)
def _load_days(spark: SparkSession, args: Arguments) -> None:
    """Incrementally load new sales files into a typed table."""
    ingest.DayTable(spark, args.output).load(
        open_csv_source(spark, args.day_files), args.strict, args.dates
    )


@command(
    "recover-days", "output", dates={**_DATES_OPTION, "default": COMMON_DATE_FORMATS}
)
def _recover_days(spark: SparkSession, args: Arguments) -> DataFrame:
    """Move lines quarantined only for their date format into the table written by load-days."""
    return (
        ingest.DayTable(spark, args.output)
        .recover(args.dates)
        .groupBy("outcome")
        .count()
    )


@command("load-stores", "store_files output")
def _load_stores(spark: SparkSession, args: Arguments) -> None:
    """Overwrite the typed store table with the contents of the store files."""
    ingest.StoreTable(spark, args.output).load(open_csv_source(spark, args.store_files))


@command("merge-reports", "history reports output")
def _merge_reports(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert store-day reports into the merged history. The history argument only seeds the first run."""
    history = open_days(spark, args.history, args.dates)
    reports = open_table(spark, args.reports)
    return (
        update.publish_merged_history(history, reports, args.output)
        .groupBy("outcome")
        .count()
    )


@command("merge-revisions", "stores revisions output")
def _merge_revisions(spark: SparkSession, args: Arguments) -> DataFrame:
    """Upsert revisions into the store table."""
    stores = open_stores(spark, args.stores)
    revisions = open_table(spark, args.revisions)
    return (
        update.publish_merged_stores(stores, revisions, args.output)
        .groupBy("outcome")
        .count()
    )


@command("refresh-footfall", "history reports stores output")
def _refresh_footfall(spark: SparkSession, args: Arguments) -> DataFrame:
    """Apply reports to the saved footfall table, and list the stores whose average daily footfall changed."""
    history, stores = _load_history_and_stores(spark, args)
    changes = update.refresh_footfall(
        history, open_table(spark, args.reports), stores, args.output
    )
    return changes.filter(
        "customer_per_day_before IS DISTINCT FROM customer_per_day_after"
    )


@command("clean", "history output")
def _clean(spark: SparkSession, args: Arguments) -> None:
    """Publish the cleaned history with missing values imputed."""
    prepare.publish_clean_history(
        open_days(spark, args.history, args.dates), args.output
    )


@command("export-features", "history stores output", **_PLAN_OPTIONS)
def _export_features(spark: SparkSession, args: Arguments) -> None:
    """Write the training table in wide format, with one named column per indicator."""
    prepare.export_wide_features(
        *_load_history_and_stores(spark, args),
        args.output,
        _load_feature_plan(spark, args),
    )


@command(
    "backfill",
    "history stores output",
    rewrite={
        "nargs": "+",
        "metavar": "MONTH",
        "help": "write these months again, given as yyyy-MM",
    },
    **_PLAN_OPTIONS,
)
def _backfill(spark: SparkSession, args: Arguments) -> DataFrame:
    """Backfill the training table by monthly partition, resuming any interrupted run."""
    backfill = Backfill.open(
        *_load_history_and_stores(spark, args),
        args.output,
        _load_feature_plan(spark, args),
    )
    if args.rewrite:
        backfill.write(args.rewrite)
    return compute_monthly_totals(backfill.run()).orderBy("sale_month")


@command(
    "expire",
    "folder",
    keep={"type": int, "default": 3, "help": "the versions to keep (default: 3)"},
)
def _expire(spark: SparkSession, args: Arguments) -> DataFrame:
    """Expire old versions in a model or output directory, and list the paths safe to delete in <folder>/expiry."""
    expiry_df = retention.expire(spark, args.folder, args.keep)
    return expiry_df.groupBy("state").agg(
        F.count("*").alias("n_paths"), F.sum("n_bytes").alias("n_bytes")
    )


@command("stream-files", "feed output", **_STREAM_OPTIONS)
def _stream_files(spark: SparkSession, args: Arguments) -> None:
    """Ingest sales files as they arrive, and maintain totals per trading day."""
    FileIngestStream(spark, args.output).run(
        read_parquet_stream(spark, args.feed), args.every
    )


@command("stream-reports", "feed output", **_STREAM_OPTIONS)
def _stream_reports(spark: SparkSession, args: Arguments) -> None:
    """Maintain a table of the latest report for each store-day."""
    LatestReportStream(spark, args.output).run(
        read_parquet_stream(spark, args.feed), args.every
    )


@command("stream-gaps", "feed output", **_STREAM_OPTIONS)
def _stream_gaps(spark: SparkSession, args: Arguments) -> DataFrame:
    """Monitor missing values and imputation values in incoming reports, by date received."""
    monitor = MissingValueMonitor(spark, args.output)
    monitor.run(read_parquet_stream(spark, args.feed), args.every)
    return monitor.read().orderBy("received_on", "column_name")


@command("stream-features", "feed model_dir output", **_STREAM_OPTIONS)
def _stream_features(spark: SparkSession, args: Arguments) -> None:
    """Transform incoming reports into the serving forecaster's features."""
    features = load_forecaster(spark, args.model_dir).features
    ReportScoringStream(spark, args.output).run(
        read_parquet_stream(spark, args.feed), features.transform, args.every
    )


@command("stream-predictions", "feed model_dir output", **_STREAM_OPTIONS)
def _stream_predictions(spark: SparkSession, args: Arguments) -> None:
    """Score incoming reports with the serving forecaster."""
    forecaster = load_forecaster(spark, args.model_dir)
    ReportScoringStream(spark, args.output).run(
        read_parquet_stream(spark, args.feed), forecaster.predict, args.every
    )


@command("stream-footfall", "feed stores output", **_STREAM_OPTIONS)
def _stream_footfall(spark: SparkSession, args: Arguments) -> DataFrame:
    """Update each store's footfall as daily sales records arrive."""
    monitor = FootfallMonitor(spark, args.output)
    monitor.run(read_parquet_stream(spark, args.feed), args.every)
    return monitor.read(open_stores(spark, args.stores))


@command("stream-errors", "feed output", **_STREAM_OPTIONS)
def _stream_errors(spark: SparkSession, args: Arguments) -> DataFrame:
    """Monitor each model's weekly percentage error as logged forecasts arrive."""
    monitor = WeeklyErrorMonitor(spark, args.output)
    monitor.run(read_parquet_stream(spark, args.feed), args.every)
    return monitor.read().orderBy("model_name", "week_start")


def main(argv: Sequence[str] | None = None) -> None:
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("tillcast").setLevel(logging.INFO)
    spark = build_session(args.command)
    with Workspace(spark):
        try:
            result = args.handler(spark, args)
        except (InputError, FileNotFoundError) as error:
            sys.exit(f"tillcast {args.command}: {error}")
        if result is not None:
            _report_result(result, args)


def _report_result(result: DataFrame, args: Arguments) -> None:
    spark = result.sparkSession
    result = checkpointed(result)
    report_path = args.report or (
        f"{args.output}/report"
        if "output" in args
        else new_scratch_path(spark, "report")
    )
    with Versions(spark, report_path).publish() as version_dir:
        n_rows = write_table(result, f"{version_dir}/table").count()
    result.show(PREVIEW_ROWS, truncate=False)
    logger.info("all %d rows are published at %s", n_rows, report_path)

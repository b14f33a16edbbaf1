"""CLI entry point: ``python -m tenderlens <command>``, also usable with spark-submit."""

import argparse
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DataType, StructType

from tenderlens.catalogue import all_queries
from tenderlens.jobs import (
    build,
    clean,
    convert,
    gate,
    incremental,
    load,
    publish,
    refresh,
)
from tenderlens.jobs.merge import NoticeTable
from tenderlens.models import predictors
from tenderlens.plans import cleaning, deliveries, staging
from tenderlens.profiling import columns
from tenderlens.quality import drift
from tenderlens.quality.checks import ValidationError
from tenderlens.scratch import checkpoint_as_parquet
from tenderlens.session import build_session
from tenderlens.sources.csv_export import CsvExport
from tenderlens.sources.csv_records import read_leading_records
from tenderlens.sources.encoding import encode_for_export
from tenderlens.sources.keyed_table import DEFAULT_PARTITIONS
from tenderlens.sources.load_log import LoadLog
from tenderlens.sources.parquet import read_parquet, write_parquet
from tenderlens.sources.warehouse import AWARDS_TABLE, Warehouse
from tenderlens.streaming.rows import (
    CleanAwardsStream,
    ValueAlertStream,
    compute_alert_thresholds,
)
from tenderlens.streaming.summaries import (
    FeedMonitorStream,
    FirstAwardsStream,
    MonthlyTrendsStream,
)

logger = logging.getLogger("tenderlens")

Options = argparse.Namespace
Command = Callable[[SparkSession, Options], None]

STREAMS = {
    "clean-awards": CleanAwardsStream,
    "first-awards": FirstAwardsStream,
    "feed-monitor": FeedMonitorStream,
    "monthly-trends": MonthlyTrendsStream,
}
PREDICTORS = {
    "single-bidder": predictors.SingleBidderPredictor,
    "sme-status": predictors.SmeStatusPredictor,
    "contract-value": predictors.ContractValuePredictor,
}

# Argument groups shared by multiple commands.
CSV_EXPORT_ARGS = {
    "--export": {
        "required": True,
        "help": "the raw export: a file or a folder of files",
    },
    "--in-parts": {
        "action": "store_true",
        "help": "each subfolder is one CSV file cut into parts",
    },
    "--types": {
        "help": "the types of further columns, such as 'lots int, title string'"
    },
}
EXPORT_ARGS = CSV_EXPORT_ARGS | {
    "--format": {
        "choices": ["csv", "parquet"],
        "default": "csv",
        "help": "Parquet needs a row_no",
    },
}
HEAD_ARGS = {
    "--head": {"type": int, "help": "read only this many records from the start"}
}
QUARANTINE_ARGS = {
    "--quarantine": {"help": "a folder for unreadable CSV records and fields"}
}
PARTITION_ARGS = {
    "--partitions": {
        "type": int,
        "default": DEFAULT_PARTITIONS,
        "help": "of a table that is new",
    }
}
CLEANED_ARGS = {"--cleaned": {"required": True, "help": "the cleaned Parquet folder"}}
UPDATES_ARGS = {"--updates": {"required": True, "help": "later deliveries, as Parquet"}}
OUTPUT_ARGS = {"--output": {"required": True, "help": "the folder to write"}}
WAREHOUSE_ARGS = {
    "--warehouse": {"required": True, "help": "the folder below which tables are kept"},
    "--raw": {"default": "raw", "help": "the raw layer's namespace"},
    "--staging": {"default": "staging", "help": "the staging layer's namespace"},
    "--marts": {"default": "marts", "help": "the marts' namespace"},
}
TABLE_ARGS = {
    "--table": {"default": AWARDS_TABLE, "help": "the table in the raw layer"}
}
STRICT_ARGS = {
    "--strict": {"action": "store_true", "help": "stop if a not-null test fails"}
}
STREAM_ARGS = {
    "--source": {"required": True, "help": "the folder in which Parquet files arrive"},
    "--interval": {
        "help": "keep running at this pace, such as '1 minute'; else catch up and stop"
    },
}
MODEL_ARGS = {
    "predictor": {"choices": PREDICTORS},
    "--model": {"required": True, "help": "the model's folder"},
}
CONF_ARGS = {
    "--conf": {
        "action": "append",
        "default": [],
        "metavar": "KEY=VALUE",
        "help": "a Spark setting",
    }
}

COMMANDS: dict[str, tuple[Command, dict]] = {}


def command(name: str, arguments: dict) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        COMMANDS[name] = handler, arguments
        return handler

    return register


def _read_csv_export(spark: SparkSession, options: Options) -> CsvExport:
    return CsvExport.read(spark, options.export, in_parts=options.in_parts)


def _parse_column_types(options: Options) -> dict[str, DataType]:
    fields = StructType.fromDDL(options.types) if options.types else ()
    return {field.name: field.dataType for field in fields}


def _read_raw_export(spark: SparkSession, options: Options) -> DataFrame:
    if options.format == "csv":
        return checkpoint_as_parquet(
            _read_csv_export(spark, options).award_rows(_parse_column_types(options))
        )
    return cleaning.lowercase_columns(read_parquet(spark, options.export))


def _get_warehouse(spark: SparkSession, options: Options) -> Warehouse:
    return Warehouse(
        spark, options.warehouse, options.raw, options.staging, options.marts
    )


def _read_profiling_input(spark: SparkSession, options: Options) -> DataFrame:
    if options.head is None:
        return _read_raw_export(spark, options)
    if options.format == "csv":
        records = read_leading_records(
            spark, options.export, options.head, options.in_parts
        )
        return checkpoint_as_parquet(
            CsvExport(records).award_rows(_parse_column_types(options))
        )
    return checkpoint_as_parquet(
        columns.head(_read_raw_export(spark, options), options.head)
    )


def _show_reports(reports: Mapping[str, DataFrame]) -> None:
    for name, report_df in reports.items():
        print(name)
        report_df.show(100, truncate=40)


def _read_model_input(spark: SparkSession, options: Options) -> DataFrame:
    raw_df = _read_raw_export(spark, options)
    return predictors.with_award_count(staging.enriched_notices(raw_df), raw_df)


@command(
    "refresh",
    CSV_EXPORT_ARGS | OUTPUT_ARGS | WAREHOUSE_ARGS | STRICT_ARGS | QUARANTINE_ARGS,
)
def _refresh(spark: SparkSession, options: Options) -> None:
    """Run the full pipeline, from the CSV export to the reports."""
    result = refresh.full_refresh(
        options.export,
        options.output,
        _get_warehouse(spark, options),
        options.strict,
        options.in_parts,
        options.quarantine,
        _parse_column_types(options),
    )
    _show_reports(result.reports)


@command(
    "clean",
    EXPORT_ARGS
    | OUTPUT_ARGS
    | QUARANTINE_ARGS
    | {
        "--partition-by": {
            "nargs": "+",
            "default": (),
            "help": "columns, such as award_year",
        }
    },
)
def _clean(spark: SparkSession, options: Options) -> None:
    """Clean and validate an export, and write it as Parquet."""
    output_path = options.output
    partition_by = options.partition_by
    if options.format == "csv":
        layout_args = (partition_by, options.in_parts, _parse_column_types(options))
        clean.clean_export(
            spark, options.export, output_path, options.quarantine, *layout_args
        )
    else:
        clean.clean_rows(_read_raw_export(spark, options), output_path, partition_by)


@command(
    "reconcile", CSV_EXPORT_ARGS | OUTPUT_ARGS | {"--quarantine": {"required": True}}
)
def _reconcile(spark: SparkSession, options: Options) -> None:
    """Clean an export and reconcile record counts for each file."""
    export = _read_csv_export(spark, options)
    report_df = clean.reconcile_export(
        export, options.output, options.quarantine, _parse_column_types(options)
    )
    _show_reports({"records": report_df})


@command("convert", CSV_EXPORT_ARGS | OUTPUT_ARGS)
def _convert(spark: SparkSession, options: Options) -> None:
    """Convert any CSV export to Parquet, inferring undeclared column types."""
    export = _read_csv_export(spark, options)
    _show_reports(
        {
            "columns": convert.convert_export(
                export, options.output, _parse_column_types(options)
            )
        }
    )


@command("drift", EXPORT_ARGS | UPDATES_ARGS | OUTPUT_ARGS)
def _drift(spark: SparkSession, options: Options) -> None:
    """Measure column drift between each delivery and the baseline export."""
    report_df = drift.delivery_drift(
        _read_raw_export(spark, options), read_parquet(spark, options.updates)
    )
    logger.info("Wrote %s", write_parquet(report_df, options.output))


@command("recalibrate", EXPORT_ARGS | OUTPUT_ARGS)
def _recalibrate(spark: SparkSession, options: Options) -> None:
    """Clean an export, deriving the value cap and columns to drop from its profile."""
    clean.clean_recalibrated(_read_raw_export(spark, options), options.output).show()


@command(
    "load",
    CLEANED_ARGS
    | WAREHOUSE_ARGS
    | TABLE_ARGS
    | {
        "--source-name": {
            "default": load.CLEANED_SOURCE,
            "help": "the source's name in the log",
        }
    },
)
def _load(spark: SparkSession, options: Options) -> None:
    """Overwrite the raw-layer table with the cleaned rows, verify it and log the load."""
    warehouse = _get_warehouse(spark, options)
    table = warehouse.raw_table(options.table)
    load.load_awards(options.cleaned, table, LoadLog.of(warehouse), options.source_name)


@command("append", CLEANED_ARGS | WAREHOUSE_ARGS | TABLE_ARGS)
def _append(spark: SparkSession, options: Options) -> None:
    """Append cleaned rows to the raw-layer table and log the load."""
    warehouse = _get_warehouse(spark, options)
    cleaned_df = read_parquet(spark, options.cleaned)
    appended = load.append_awards(cleaned_df, warehouse.raw_table(options.table))
    LoadLog.of(warehouse).record(options.table, {options.cleaned: appended})


@command("check-sources", WAREHOUSE_ARGS | TABLE_ARGS | STRICT_ARGS)
def _check_sources(spark: SparkSession, options: Options) -> None:
    """Run the not-null checks on the raw-layer table."""
    load.check_sources(
        _get_warehouse(spark, options).raw_table(options.table), options.strict
    )


@command("build-marts", WAREHOUSE_ARGS | TABLE_ARGS)
def _build_marts(spark: SparkSession, options: Options) -> None:
    """Create the staging views and materialise the five marts."""
    build.build_marts(_get_warehouse(spark, options), options.table)


@command("report", WAREHOUSE_ARGS | OUTPUT_ARGS)
def _report(spark: SparkSession, options: Options) -> None:
    """Publish the four reports from the mart tables."""
    _show_reports(
        publish.publish_reports(_get_warehouse(spark, options), options.output)
    )


@command("encode", CLEANED_ARGS | OUTPUT_ARGS)
def _encode(spark: SparkSession, options: Options) -> None:
    """Encode the cleaned rows for an external warehouse and write them as Parquet."""
    encoded_df = encode_for_export(read_parquet(spark, options.cleaned))
    logger.info("Encoded %s", write_parquet(encoded_df, options.output))


@command("profile", EXPORT_ARGS | HEAD_ARGS | OUTPUT_ARGS)
def _profile(spark: SparkSession, options: Options) -> None:
    """Profile the columns of an export."""
    _show_reports(
        publish.profile_export(_read_profiling_input(spark, options), options.output)
    )


@command("missingness", EXPORT_ARGS | HEAD_ARGS | OUTPUT_ARGS)
def _missingness(spark: SparkSession, options: Options) -> None:
    """Measure the missing-value rate of each column in an export."""
    _show_reports(
        publish.analyse_missingness(
            _read_profiling_input(spark, options), options.output
        )
    )


@command("explore", EXPORT_ARGS | HEAD_ARGS | OUTPUT_ARGS)
def _explore(spark: SparkSession, options: Options) -> None:
    """Show an export's distribution by year, procedure, value, country and product."""
    _show_reports(
        publish.explore_export(_read_profiling_input(spark, options), options.output)
    )


@command(
    "load-deliveries",
    UPDATES_ARGS | WAREHOUSE_ARGS | {"--table": {"default": "deliveries"}},
)
def _load_deliveries(spark: SparkSession, options: Options) -> None:
    """Load deliveries and late-arriving rows that are not yet in the load log."""
    warehouse = _get_warehouse(spark, options)
    updates_df = read_parquet(spark, options.updates)
    load.load_deliveries(
        updates_df, warehouse.raw_table(options.table), LoadLog.of(warehouse)
    )


@command(
    "gate",
    UPDATES_ARGS
    | OUTPUT_ARGS
    | {
        "--quarantine": {"required": True},
        "--replace": {
            "action": "store_true",
            "help": "discard the deliveries' stored rows",
        },
    },
)
def _gate(spark: SparkSession, options: Options) -> None:
    """Publish the deliveries that pass validation, and quarantine the others."""
    updates_df = read_parquet(spark, options.updates)
    gate.apply_quality_gate(
        updates_df, options.output, options.quarantine, options.replace
    ).show()


@command(
    "merge",
    UPDATES_ARGS
    | WAREHOUSE_ARGS
    | TABLE_ARGS
    | PARTITION_ARGS
    | {
        "--notices": {"required": True, "help": "the notice table's folder"},
        "--mart": {
            "help": "a name under which to keep the monthly mart current as well"
        },
    },
)
def _merge(spark: SparkSession, options: Options) -> None:
    """Merge deliveries into the notice table, initialising it from the raw layer if needed."""
    warehouse = _get_warehouse(spark, options)
    notice_table = NoticeTable(spark, options.notices, options.partitions)
    build.create_views(warehouse, options.table)
    notice_table.create_if_absent(warehouse.read_view(staging.NOTICES.name))
    notice_table.merge(read_parquet(spark, options.updates))
    if options.mart:
        incremental.refresh_monthly_mart(
            notice_table, warehouse.mart_table(options.mart)
        )


@command("history", UPDATES_ARGS | WAREHOUSE_ARGS | TABLE_ARGS)
def _history(spark: SparkSession, options: Options) -> None:
    """Rebuild the notice history table from the raw-layer table and all deliveries."""
    warehouse = _get_warehouse(spark, options)
    build.create_views(warehouse, options.table)
    notices_df = warehouse.read_view(staging.NOTICES.name)
    history_df = deliveries.notice_history(
        notices_df, read_parquet(spark, options.updates)
    )
    warehouse.mart_table("notice_history").replace(history_df)


@command(
    "stream", {"job": {"choices": STREAMS}} | STREAM_ARGS | OUTPUT_ARGS | PARTITION_ARGS
)
def _stream(spark: SparkSession, options: Options) -> None:
    """Start or resume a streaming job."""
    job = STREAMS[options.job](
        spark, options.source, options.output, partitions=options.partitions
    )
    job.start(options.interval).awaitTermination()


@command("alert", EXPORT_ARGS | STREAM_ARGS | OUTPUT_ARGS)
def _alert(spark: SparkSession, options: Options) -> None:
    """Stream alerts for outlier lot values, using thresholds from a baseline export."""
    thresholds = compute_alert_thresholds(_read_raw_export(spark, options))
    job = ValueAlertStream(spark, options.source, options.output, thresholds=thresholds)
    job.start(options.interval).awaitTermination()


@command("train", MODEL_ARGS | EXPORT_ARGS)
def _train(spark: SparkSession, options: Options) -> None:
    """Train and save a model, and report its test error against a baseline."""
    PREDICTORS[options.predictor]().train_and_score(
        _read_model_input(spark, options), options.model
    )


@command("score", MODEL_ARGS | EXPORT_ARGS | OUTPUT_ARGS)
def _score(spark: SparkSession, options: Options) -> None:
    """Score the notices in an export with a saved model."""
    scored_df = PREDICTORS[options.predictor]().score(
        _read_model_input(spark, options), options.model
    )
    logger.info("Scored %s", write_parquet(scored_df, options.output))


@command(
    "query",
    {
        "name": {
            "choices": all_queries(),
            "metavar": "name",
            "help": "one of: %(choices)s",
        },
        "--data": {"required": True, "help": "the data folder"},
        "--output": {
            "help": "a folder for the result; without it the first rows are shown"
        },
    },
)
def _query(spark: SparkSession, options: Options) -> None:
    """Run a predefined query on a data folder."""
    result_df = all_queries()[options.name](spark, options.data)
    if options.output:
        logger.info("Wrote %s", write_parquet(result_df, options.output))
    else:
        result_df.show(truncate=40)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tenderlens", description="Procurement analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, (handler, arguments) in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for flag, kwargs in (arguments | CONF_ARGS).items():
            subparser.add_argument(flag, **kwargs)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code: 0 on success, 1 if data validation fails."""
    options = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    spark_conf = dict(setting.split("=", 1) for setting in options.conf)
    try:
        options.run(build_session(f"tenderlens {options.command}", spark_conf), options)
    except ValidationError as error:
        logger.error("Validation failed: %s", error)
        return 1
    return 0

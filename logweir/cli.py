"""Publish, ingest and analyse web access logs with Spark."""

import argparse
import ast
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from logweir import catalog, session
from logweir.operators import framing
from logweir.plans.intake import consume, load, publish, restore
from logweir.plans.reports import runs, weekday
from logweir.plans.upkeep import backfill, compact, dedupe, expire
from logweir.sources import landed, topics
from logweir.sources.log_files import open_logs
from logweir.streaming import (
    accounting,
    daily_counts,
    ingest,
    live_sessions,
    log_folder,
    new_endpoints,
    quarantine,
    redelivery,
    time_windows,
    weekday_reports,
)
from logweir.streaming.runs import DRAIN, FOLLOW, Follow, RunFolder, Schedule

log = logging.getLogger(__name__)

Arguments = argparse.Namespace

# Streaming ingestion functions, keyed by --mode.
INGEST_MODES = {
    "plain": ingest.ingest,
    "quarantine": quarantine.ingest_with_quarantine,
    "ledger": accounting.ingest_with_ledger,
    "without-resends": redelivery.ingest_without_resends,
}

# Tables updated incrementally from a record stream. The second group also needs historical data.
STREAMING_TABLES = {
    "weekday-reports": weekday_reports.track_weekday_reports,
    "hourly-status-counts": time_windows.track_hourly_status_counts,
    "error-rate-alerts": time_windows.track_error_rate_alerts,
    "sessions": live_sessions.track_sessions,
}
STREAMING_TABLES_WITH_HISTORY = {
    "daily-counts": daily_counts.track_daily_counts,
    "new-endpoints": new_endpoints.track_new_endpoints,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. Exceptions propagate, so the process exits non-zero on failure."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(
        format="%(asctime)s %(levelname)s %(message)s", filename=args.log_file
    )
    logging.getLogger("logweir").setLevel(logging.INFO)
    result_df = args.command(args)
    if result_df is not None:
        result_df.show(truncate=100)


def _publish(args: Arguments) -> None:
    """Batch log file lines into messages and publish them to a topic."""
    framing_args = args.lines_per_message, args.delimiter, args.file_id_pattern
    publish.publish(_spark(args), args.input, _build_topic(args), *framing_args)


def _consume(args: Arguments) -> DataFrame:
    """Ingest a topic, then save the standard reports."""
    return weekday.sort_reports(
        consume.consume(
            _spark(args),
            _build_topic(args),
            _resolve_run_folder(args),
            _build_schedule(args),
            args.delimiter,
        )
    )


def _end_to_end(args: Arguments) -> DataFrame:
    """Publish log files, ingest them, and save the standard reports."""
    reports_df = consume.publish_and_consume(
        _spark(args),
        args.input,
        _build_topic(args),
        _resolve_run_folder(args),
        args.lines_per_message,
        args.delimiter,
    )
    return weekday.sort_reports(reports_df)


def _ingest(args: Arguments) -> DataFrame:
    """Ingest a topic, optionally with a quarantine, a ledger or message deduplication."""
    messages_df = _build_topic(args).subscribe(_spark(args))
    return INGEST_MODES[args.mode](
        messages_df, _resolve_run_folder(args), _build_schedule(args), args.delimiter
    )


def _watch(args: Arguments) -> DataFrame:
    """Watch a directory and ingest each log file exactly once."""
    records_df = log_folder.ingest_folder(
        _spark(args), args.folder, _resolve_run_folder(args), _build_schedule(args)
    )
    return weekday.row_count(records_df)


def _archive(args: Arguments) -> None:
    """Archive a topic's raw messages to a run folder."""
    publish.archive(_spark(args), _build_topic(args), _resolve_run_folder(args))


def _restore(args: Arguments) -> None:
    """Rebuild the numbered lines of the published files from an archive."""
    archived_df = topics.FolderTopic(args.archive).read(_spark(args))
    restore.restore_lines(archived_df, args.delimiter).write.parquet(args.target)


def _track(args: Arguments) -> DataFrame:
    """Update a streaming result table as messages arrive."""
    spark = _spark(args)
    records_df = framing.unpack_records(
        _build_topic(args).subscribe(spark), args.delimiter
    )
    if args.table in STREAMING_TABLES:
        return STREAMING_TABLES[args.table](
            records_df, _resolve_run_folder(args), _build_schedule(args)
        )
    if not args.history:
        raise SystemExit(f"{args.table} needs --history")
    history_df = landed.read_external_table(spark, args.history)
    return STREAMING_TABLES_WITH_HISTORY[args.table](
        records_df, history_df, _resolve_run_folder(args), _build_schedule(args)
    )


def _load(args: Arguments) -> DataFrame:
    """Parse log files directly into a new landed table."""
    return weekday.row_count(load.load(_spark(args), args.input, args.table))


def _report(args: Arguments) -> DataFrame:
    """Save the standard reports for a landed table."""
    records_df = landed.read_external_table(_spark(args), args.table)
    return weekday.sort_reports(weekday.save_reports(records_df, args.output_dir))


def _summarise_runs(args: Arguments) -> DataFrame:
    """Summarise the landed table of every run in a save directory."""
    return runs.report_on_runs(_spark(args), args.save_dir).orderBy(
        "run_id", "log_date"
    )


def _copy(args: Arguments) -> None:
    """Create a writable copy of a landed table with the standard column names."""
    backfill.create_writable_copy(
        landed.read_external_table(_spark(args), args.table), args.target
    )


def _backfill(args: Arguments) -> DataFrame:
    """Backfill a landed table with missing records from log files."""
    spark = _spark(args)
    lines_df = open_logs(args.input).lines(spark)
    if args.copy_from:
        backfill.create_writable_copy(
            landed.read_external_table(spark, args.copy_from), args.table
        )
    return backfill.backfill(lines_df, args.table).orderBy("log_date")


def _compact(args: Arguments) -> DataFrame:
    """Compact a landed table into fewer files, partitioned by date."""
    summary_df = compact.compact(
        _spark(args), args.table, args.target, args.file_bytes, args.dates
    )
    return summary_df.orderBy("log_date")


def _dedupe(args: Arguments) -> DataFrame:
    """Write a copy of a landed table with exact duplicates removed."""
    return dedupe.dedupe(
        landed.read_external_table(_spark(args), args.table), args.target
    )


def _expire(args: Arguments) -> DataFrame:
    """Roll up a retained log's expired records into daily counts and report on its full history."""
    spark = _spark(args)
    retained_log = expire.RetainedLog(spark, args.folder)
    if args.add:
        load_no, table_path = args.add
        retained_log.add(int(load_no), landed.read_external_table(spark, table_path))
    retained_log.expire(args.cutoff)
    return retained_log.weekday_report()


def _run_job(args: Arguments) -> DataFrame | None:
    """Run a registered job on a data directory or a run folder."""
    options = {name: _parse_literal(text) for name, text in args.settings}
    result_df = catalog.jobs()[args.name](_spark(args), args.data_dir, **options)
    if not args.output:
        return result_df
    result_df.write.parquet(args.output)
    return None


def _list_jobs(args: Arguments) -> None:
    """List the registered jobs."""
    for name, job_fn in catalog.jobs().items():
        print(f"{name:32}{catalog.get_job_description(job_fn)}")


def _spark(args: Arguments) -> SparkSession:
    return session.start(config={"spark.ui.enabled": str(args.spark_ui).lower()})


def _build_topic(args: Arguments) -> topics.Topic:
    if args.topic_folder:
        return topics.FolderTopic(
            args.topic_folder, args.topic, dict(args.topic_options)
        )
    return topics.KafkaTopic(
        args.topic, args.broker, args.group_id, dict(args.topic_options)
    )


def _resolve_run_folder(args: Arguments) -> RunFolder:
    run_id_kwargs = {"run_id": args.run_id} if args.run_id else {}
    run = RunFolder(args.save_dir, file_system=args.file_system, **run_id_kwargs)
    log.info("run %s writes to %s", run.run_id, run.root)
    return run


def _build_schedule(args: Arguments) -> Schedule:
    return Follow(args.interval, args.idle) if args.follow else DRAIN


def _parse_key_value(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _parse_literal(text: str) -> object:
    try:
        return ast.literal_eval(text)
    except (SyntaxError, ValueError):
        return text


def _add_input_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "input", help="text file, folder or glob, or a *.parquet table of lines"
    )


def _add_batching_args(parser: argparse.ArgumentParser) -> None:
    default = framing.LINES_PER_MESSAGE
    parser.add_argument(
        "--lines-per-message", type=int, default=default, help="at most this many"
    )


def _add_table_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("table", help="path or URI of the landed table")


def _add_target_args(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("target", help="path or URI of the table to write")


def _add_topic_args(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("topic").add_argument
    add("--broker", default=topics.DEFAULT_BROKER, help="Kafka bootstrap servers")
    add("--topic", default=topics.DEFAULT_TOPIC, help="topic name")
    add("--group-id", help="Kafka consumer group")
    add("--topic-folder", help="a Parquet folder to use in place of a broker")
    add(
        "--delimiter",
        default=framing.DELIMITER,
        help="what separates the lines of a message",
    )
    add(
        "--topic-option",
        dest="topic_options",
        metavar="NAME=VALUE",
        type=_parse_key_value,
        action="append",
        default=[],
        help="an option for Spark's source or sink, such as maxOffsetsPerTrigger=100000",
    )


def _add_run_args(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("run folder").add_argument
    add("--save-dir", required=True, help="the folder that holds all runs")
    add("--file-system", help="a URI to put before it, such as hdfs://namenode:9000")
    add(
        "--run-id",
        help="the run to resume; without it a new run is named after its start time",
    )


def _add_schedule_args(parser: argparse.ArgumentParser) -> None:
    add = parser.add_argument_group("schedule").add_argument
    add(
        "--follow",
        action="store_true",
        help="keep reading until the topic has gone quiet",
    )
    add(
        "--interval",
        type=float,
        default=FOLLOW.interval_seconds,
        help="seconds between looks",
    )
    add(
        "--idle",
        type=float,
        default=FOLLOW.idle_seconds,
        help="quiet seconds to stop at, or inf",
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="logweir", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *argument_groups: Callable
    ) -> Callable:
        subparser = subparsers.add_parser(
            name,
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=argparse.ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(command=handler)
        subparser.add_argument(
            "--log-file", help="write the log to this file, not to the console"
        )
        subparser.add_argument(
            "--spark-ui", action="store_true", help="serve Spark's web page"
        )
        for add_group in argument_groups:
            add_group(subparser)
        return subparser.add_argument

    add = add_command(
        "publish", _publish, _add_input_args, _add_batching_args, _add_topic_args
    )
    add(
        "--file-id-pattern",
        help="a regular expression whose group finds a file's id in its URI",
    )

    add_command("consume", _consume, _add_topic_args, _add_run_args, _add_schedule_args)
    add_command(
        "run",
        _end_to_end,
        _add_input_args,
        _add_batching_args,
        _add_topic_args,
        _add_run_args,
    )
    add_command("archive", _archive, _add_topic_args, _add_run_args)

    add = add_command("restore", _restore)
    add("archive", help="the log_messages.parquet that 'archive' wrote")
    add("target", help="path or URI of the table to write")
    add(
        "--delimiter",
        default=framing.DELIMITER,
        help="what separates the lines of a message",
    )

    add = add_command(
        "ingest", _ingest, _add_topic_args, _add_run_args, _add_schedule_args
    )
    add(
        "--mode",
        choices=INGEST_MODES,
        default="plain",
        help="what to do besides landing",
    )

    add = add_command("watch", _watch, _add_run_args, _add_schedule_args)
    add("folder", help="where finished text logs arrive")

    add = add_command(
        "track", _track, _add_topic_args, _add_run_args, _add_schedule_args
    )
    add("table", choices=[*STREAMING_TABLES, *STREAMING_TABLES_WITH_HISTORY])
    add("--history", help="the landed table to start from or compare with")

    add_command("load", _load, _add_input_args, _add_table_args)

    add = add_command("report", _report, _add_table_args)
    add("output_dir", help="the folder for the two CSV files")

    add = add_command("runs", _summarise_runs)
    add("save_dir", help="the folder that holds all runs")

    add_command("copy", _copy, _add_table_args, _add_target_args)

    add = add_command("backfill", _backfill, _add_input_args, _add_table_args)
    add("--copy-from", help="first create the table as a writable copy of this one")

    add = add_command("compact", _compact, _add_table_args, _add_target_args)
    add(
        "--file-bytes",
        type=int,
        default=compact.TARGET_FILE_BYTES,
        help="file size to aim for",
    )
    add("--dates", type=date.fromisoformat, nargs="+", help="rewrite only these dates")

    add_command("dedupe", _dedupe, _add_table_args, _add_target_args)

    add = add_command("expire", _expire)
    add("folder", help="the folder of the retained log")
    add("cutoff", type=date.fromisoformat, help="the first date whose records are kept")
    add(
        "--add",
        nargs=2,
        metavar=("LOAD_NO", "TABLE"),
        help="first append this table, once",
    )

    add = add_command("job", _run_job)
    add(
        "name",
        choices=catalog.jobs(),
        metavar="name",
        help="one of those that 'jobs' lists",
    )
    add(
        "data_dir",
        help="a folder with log_records.parquet, or the other tables the job reads",
    )
    add(
        "--output",
        help="write the result here as Parquet, instead of showing its first rows",
    )
    add(
        "--set",
        dest="settings",
        metavar="NAME=VALUE",
        type=_parse_key_value,
        action="append",
        default=[],
        help="a parameter of the job, such as limit=20",
    )

    add_command("jobs", _list_jobs)
    return parser

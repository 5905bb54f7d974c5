"""The command line: the routine jobs on stored tables, and any plan on a data folder."""

import argparse
import ast
import sys
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from trailkeep.errors import InconsistentTable, LoadFailed, TrailkeepError
from trailkeep.functions.ciphers import DataKey
from trailkeep.functions.times import parse_instant
from trailkeep.operators import encryption, privacy
from trailkeep.operators.audit import exports, load, maintenance
from trailkeep.operators.audit.archive import Archive
from trailkeep.operators.versioning import backups, consistency
from trailkeep.operators.versioning.stored import StoredTable
from trailkeep.operators.versioning.table import VersionedTable
from trailkeep.plans.catalog import discover_plans
from trailkeep.schemas import AUDIT_EXPORT
from trailkeep.session import build_session
from trailkeep.sources.log_files import AUDIT_FILES, FILE_FORMATS
from trailkeep.sources.store import Store
from trailkeep.streaming.audit import start_load, start_table_load
from trailkeep.streaming.runtime import StreamRun

EXIT_REFUSED = 1
EXIT_CLEANUP_REQUIRED = 3

Arguments = argparse.Namespace


def _write_or_show(rows: DataFrame, output: str | None) -> None:
    if output:
        rows.write.parquet(output)
    else:
        rows.show(truncate=40)


def _run(spark: SparkSession, args: Arguments) -> None:
    """Run a plan on a data folder."""
    _write_or_show(
        discover_plans()[args.plan](spark, args.data_dir, **dict(args.set)), args.output
    )


def _build_load_options(args: Arguments) -> load.LoadOptions:
    rules = {
        "all": load.AllNewKeys,
        "one-per-key": load.OnePerNewKey,
        "lost": load.LostEvents,
    }
    return load.LoadOptions(
        rules[args.rule](), args.strict, args.cold, _load_optional_key(args)
    )


def _load_audit(spark: SparkSession, args: Arguments) -> None:
    """Load the log's new records into the archive, once."""
    run_load = load.load_log_table if args.collected else load.load_log
    print(
        run_load(
            spark,
            args.log,
            args.archive,
            args.pattern,
            args.format,
            _build_load_options(args),
        )
    )


def _follow_audit(spark: SparkSession, args: Arguments) -> None:
    """Load new log files into the archive as they appear."""
    run = StreamRun(args.checkpoint, args.interval, args.until_caught_up)
    start = start_table_load if args.collected else start_load
    start(
        spark, args.log, args.archive, run, args.pattern, _build_load_options(args)
    ).awaitTermination()


def _load_exports(spark: SparkSession, args: Arguments) -> None:
    """Load a table of exported JSON lines into an archive of their own."""
    lines = spark.read.schema(AUDIT_EXPORT).parquet(args.lines)
    print(*exports.load_exports(lines, args.archive, args.strict), sep="\n")


def _compact(spark: SparkSession, args: Arguments) -> list[str]:
    """Merge the archive's small files."""
    return maintenance.compact(Archive.open(spark, args.archive), args.date)


def _move_to_cold(spark: SparkSession, args: Arguments) -> list[str]:
    """Move the archive's old dates to a cold archive."""
    hot = Archive.open(spark, args.archive)
    cold = Archive.open_or_create(spark, args.cold, hot.schema)
    return maintenance.move_to_cold(hot, cold, args.before)


def _leftovers(spark: SparkSession, args: Arguments) -> list[str]:
    """List the folders of a stored table or archive that are no longer used."""
    return Store(spark, args.location).sweep()


def _restore(spark: SparkSession, args: Arguments) -> list[str]:
    """Replace a stored table with a backup set."""
    return backups.restore(
        spark.read.parquet(args.backups), args.set_number, args.table
    ).sweep()


def _start_versioning(spark: SparkSession, args: Arguments) -> None:
    """Turn a restored plain table into a versioned one."""
    StoredTable.convert(Store(spark, args.table), args.key)


def _merge(spark: SparkSession, args: Arguments) -> None:
    """Apply a feed of inserts, updates and deletes to a versioned table."""
    StoredTable.open(spark, args.table).merge(
        spark.read.parquet(args.feed), _load_optional_key(args)
    )


def _update(spark: SparkSession, args: Arguments) -> None:
    """Assign values in the matching rows of a versioned table."""
    stored = StoredTable.open(spark, args.table)
    values = {c: F.expr(sql) for c, sql in args.set}
    stored.update(
        F.expr(args.where), values, args.at or _utc_now(), _load_optional_key(args)
    )


def _read(spark: SparkSession, args: Arguments) -> None:
    """Read a versioned table as it is, or as it was at an instant."""
    table = _open_table_for_read(spark, args)
    _write_or_show(table.as_of(args.as_of) if args.as_of else table.read(), args.output)


def _history(spark: SparkSession, args: Arguments) -> None:
    """Read the superseded versions of a table, whether its history is attached or not."""
    _write_or_show(
        _open_table_for_read(spark, args).history.filter(args.where), args.output
    )


def _detach(spark: SparkSession, args: Arguments) -> None:
    """Turn versioning off, so that edits record no old versions."""
    StoredTable.open(spark, args.table).disable_versioning()


def _attach(spark: SparkSession, args: Arguments) -> None:
    """Turn versioning on again, or list the inverted and overlapping versions that forbid it."""
    stored = StoredTable.open(spark, args.table)
    try:
        stored.enable_versioning()
    except InconsistentTable:
        _write_or_show(consistency.count_period_violations(stored.table), args.output)
        raise


def _repair(spark: SparkSession, args: Arguments) -> None:
    """Restore columns of a versioned table from an earlier instant."""
    stored = StoredTable.open(spark, args.table)
    stored.repair(
        args.column, args.as_of, args.at or _utc_now(), _load_optional_key(args)
    )


def _erase(spark: SparkSession, args: Arguments) -> list[str]:
    """Erase the people in a Parquet table of keys from a table, other stores and an archive."""
    table = StoredTable.open(spark, args.table)
    stores = [Store(spark, at) for at in args.store]
    archive = Archive.open(spark, args.archive) if args.archive else None
    return privacy.erase(spark.read.parquet(args.people), table, stores, archive)


def _purge_history(spark: SparkSession, args: Arguments) -> list[str]:
    """Delete a versioned table's history, or the part of it before a cutoff."""
    return StoredTable.open(spark, args.table).expire_history(args.cutoff)


def _encrypt_table(spark: SparkSession, args: Arguments) -> None:
    """Copy a versioned table to a new location with its data columns encrypted."""
    table = StoredTable.open(spark, args.table).table
    StoredTable.create(
        encryption.encrypt_table(table, _key(args.key_file)), args.target
    )


def _decrypt_table(spark: SparkSession, args: Arguments) -> None:
    """Rewrite an encrypted table as plain data."""
    source = Store(spark, args.table)
    target = Store(spark, args.target)
    encryption.decrypt_store(source, target, _key(args.key_file))


def _encrypt_archive(spark: SparkSession, args: Arguments) -> None:
    """Copy an archive to a new location with its statements and details encrypted."""
    plain, *cold_tiers = Archive.open(spark, args.archive).tiers()
    encrypted = encryption.encrypt_archive(
        plain.rows(), args.target, _key(args.key_file)
    )
    for cold in cold_tiers:
        encrypted.add_tier(cold)


def _rotate_key(spark: SparkSession, args: Arguments) -> list[str]:
    """Re-encrypt an encrypted archive under the next key version, or resume doing so."""
    old = _key(args.old_key_file, args.new_version - 1)
    new = _key(args.new_key_file, args.new_version)
    return encryption.rotate_key(Archive.open(spark, args.archive), old, new)


def _key(path: str, version: int = 1) -> DataKey:
    """A key from a local file of raw bytes; an argument would show in process listings."""
    return DataKey(Path(path).read_bytes(), version)


def _load_optional_key(args: Arguments) -> DataKey | None:
    return _key(args.key_file, args.key_version) if args.key_file else None


def _open_table_for_read(spark: SparkSession, args: Arguments) -> VersionedTable:
    stored = StoredTable.open(spark, args.table)
    return stored.decrypted(_load_optional_key(args)) if args.key_file else stored.table


def _utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def _assignment(text: str) -> tuple[str, str]:
    column, expression = text.split("=", 1)
    return column.strip(), expression


def _parameter(text: str) -> tuple[str, object]:
    """``name=value``, where the value is a Python literal or else plain text."""
    name, value = text.split("=", 1)
    try:
        return name, ast.literal_eval(value)
    except (SyntaxError, ValueError):
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="trailkeep", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="command")
    commands.add_parser("list", help="List the plans.")

    def command(action: Callable, *locations: str, takes_key: bool = False) -> Callable:
        name = action.__name__.strip("_").replace("_", "-")
        arguments = commands.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        arguments.set_defaults(action=action)
        for location in locations:
            arguments.add_argument(location)
        if takes_key:
            arguments.add_argument(
                "--key-file", help="the key, if the data is encrypted"
            )
            arguments.add_argument("--key-version", type=int, default=1)
        return arguments.add_argument

    time = {"type": parse_instant}
    output = {"help": "a new folder for Parquet files"}
    edit_time = {**time, "help": "the time of the change; now, in UTC, by default"}
    add = command(_run)
    add("plan", choices=discover_plans(), metavar="plan")
    add("data_dir")
    add("--set", type=_parameter, action="append", default=[], metavar="NAME=VALUE")
    add("--output", **output)

    once = command(_load_audit, "log", "archive", takes_key=True)
    once("--format", choices=FILE_FORMATS, default="parquet")
    follow = command(_follow_audit, "log", "archive", "checkpoint", takes_key=True)
    follow("--interval", help="such as '30 seconds'")
    follow("--until-caught-up", action="store_true")
    for add in (once, follow):
        add(
            "--pattern",
            default=AUDIT_FILES,
            help="wildcard on the names in the log folder",
        )
        add(
            "--collected",
            action="store_true",
            help="match the file_name column of one table",
        )
        add("--rule", choices=("all", "one-per-key", "lost"), default="all")
        add("--strict", action="store_true", help="fail on any invalid record")
        add(
            "--cold",
            action="append",
            default=[],
            help="a further archive whose keys count",
        )
    command(_load_exports, "lines", "archive")("--strict", action="store_true")
    command(_compact, "archive")("--date", type=date.fromisoformat, action="append")
    command(_move_to_cold, "archive", "cold")(
        "--before", type=date.fromisoformat, required=True
    )
    command(_leftovers, "location")

    command(_restore, "backups", "table")("--set-number", type=int, required=True)
    command(_start_versioning, "table")("--key", action="append", required=True)
    command(_merge, "table", "feed", takes_key=True)
    add = command(_update, "table", takes_key=True)
    add("--where", required=True, help="a SQL condition")
    add("--set", type=_assignment, action="append", required=True, metavar="COLUMN=SQL")
    add("--at", **edit_time)
    add = command(_read, "table", takes_key=True)
    add("--as-of", **time)
    add("--output", **output)
    add = command(_history, "table", takes_key=True)
    add("--where", default="true", help="a SQL condition")
    add("--output", **output)
    command(_detach, "table")
    command(_attach, "table")("--output", **output)
    add = command(_repair, "table", takes_key=True)
    add("--column", action="append", required=True)
    add("--as-of", **time, required=True)
    add("--at", **edit_time)
    add = command(_erase, "people", "table")
    add(
        "--store",
        action="append",
        default=[],
        help="a further store that holds their rows",
    )
    add("--archive", help="an archive whose statements quote their addresses")
    command(_purge_history, "table")("--cutoff", **time)

    command(_encrypt_table, "table", "target", "key_file")
    command(_decrypt_table, "table", "target", "key_file")
    command(_encrypt_archive, "archive", "target", "key_file")
    add = command(_rotate_key, "archive", "old_key_file", "new_key_file")
    add("--new-version", type=int, required=True)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, plan in discover_plans().items():
            print(f"{name:28} {plan.__doc__.splitlines()[0]}")
        return 0
    try:
        leftovers = args.action(
            SparkSession.getActiveSession() or build_session(), args
        )
    except LoadFailed:
        raise
    except TrailkeepError as refusal:
        print(f"refused: {refusal}", file=sys.stderr)
        return EXIT_REFUSED
    if leftovers:
        print(
            "done, but these folders of earlier runs still hold old data:",
            file=sys.stderr,
        )
        print(*leftovers, sep="\n")
        return EXIT_CLEANUP_REQUIRED
    return 0

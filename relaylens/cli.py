"""The command line: list and run jobs, build and test the models, maintain tables, run streams."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import UTC, date, datetime
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from relaylens.kinds import CONTACT_LIST, PROFILE
from relaylens.loads import flat, landing, upkeep, upserts
from relaylens.plans import build
from relaylens.plans.clock import set_reading_date
from relaylens.plans.declarations import Declaration, parse_declarations
from relaylens.plans.targets import Target, load_seed
from relaylens.session import start_session
from relaylens.settings import DEFAULTS, Settings
from relaylens.sources.flatten import flatten
from relaylens.sources.listing import RAW_SCHEMA, record_arrivals
from relaylens.sources.parsed import Mirror, flat_table
from relaylens.sources.tables import KINDS_SCHEMA, stream_raw
from relaylens.storage.scratch import clearing_steps
from relaylens.streaming import STREAMS

AREAS = (
    "models",
    "loads",
    "plans",
    "quality",
    "activity",
    "content",
    "payments",
    "social",
    "identity",
)
LOAD_COMMANDS = "refresh incremental append backfill mirror events profiles follows activity sketches".split()


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all batch jobs by name: the public functions of each area's ``jobs`` module."""
    modules = [import_module(f"relaylens.{area}.jobs") for area in AREAS]
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def _assignment(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, not {text!r}")
    return name, value


def _parse_boolean(text: str) -> bool:
    if text.lower() not in ("true", "false"):
        raise ValueError("expected true or false")
    return text.lower() == "true"


def _setting(text: str) -> tuple[str, object]:
    name, value = _assignment(text)
    valid_names = [
        field.name for field in dataclasses.fields(Settings) if field.name != "today"
    ]
    if name not in valid_names:
        raise argparse.ArgumentTypeError(
            f"unknown setting {name!r}; choose from {', '.join(valid_names)}"
        )
    default = getattr(DEFAULTS, name)
    try:
        if isinstance(default, Mapping):
            pairs = (pair.split(":") for pair in value.split(","))
            parsed = {**default, **{int(kind): int(weight) for kind, weight in pairs}}
        elif isinstance(default, bool):
            parsed = _parse_boolean(value)
        else:
            parsed = type(default)(value)
        Settings(**{name: parsed})
    except (ValueError, ArithmeticError) as error:
        raise argparse.ArgumentTypeError(
            f"{value!r} is no valid {name}: {error}"
        ) from error
    return name, parsed


def _declarations(path: str) -> list[Declaration]:
    try:
        return parse_declarations(json.loads(Path(path).read_text(encoding="utf-8")))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(
            f"{path} holds no valid declarations: {error}"
        ) from error


def _filter_kwargs(func: Callable[..., object], **kwargs: object) -> dict[str, object]:
    return {
        name: value
        for name, value in kwargs.items()
        if name in inspect.signature(func).parameters
    }


def _target_from_args(args: argparse.Namespace) -> Target:
    return Target(args.target, args.location, args.schema, args.shared_schemas)


def _run(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> int:
    job = jobs()[args.job]
    result = job(
        spark, args.data, **_filter_kwargs(job, settings=settings, folder=args.folder)
    )
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()
    return 0


def _build(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> int:
    options = (
        args.select,
        args.full_refresh,
        args.strategy,
        args.as_tables,
        args.declare,
    )
    build.publish(spark, args.source, _target_from_args(args), settings, *options)
    return _test(spark, args, settings)


def _test(spark: SparkSession, args: argparse.Namespace, _: Settings) -> int:
    report = build.inspect_published(
        spark, _target_from_args(args), args.select, args.not_null
    )
    report.models.show(truncate=False)
    report.tests.show(truncate=False)
    passed = report.passed
    if args.declare:
        declared_results = build.run_declared_tests(
            spark, _target_from_args(args), args.declare
        )
        declared_results.show(declared_results.count(), truncate=False)
        passed &= declared_results.filter("NOT passed").isEmpty()
    return 0 if passed else 1


def _clock(spark: SparkSession, args: argparse.Namespace, _: Settings) -> int:
    set_reading_date(spark, _target_from_args(args), args.date)
    return 0


def _land(spark: SparkSession, args: argparse.Namespace, _: Settings) -> int:
    raw = spark.read.schema(RAW_SCHEMA).parquet(args.source)
    is_new = landing.land(landing.source_table(spark, args.table), args.name, raw)
    print(f"landed {args.name}" if is_new else f"{args.name} had landed before")
    return 0


def _upkeep(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> int:
    upkeep.keep_up(
        flat_table(spark, args.table),
        settings.days_ago(args.keep_days),
        args.file_bytes,
    )
    return 0


def _seed(spark: SparkSession, args: argparse.Namespace, _: Settings) -> int:
    seed_df = load_seed(
        spark, _target_from_args(args), args.table, args.file, args.columns
    )
    print(f"loaded {seed_df.count()} rows")
    return 0


def _load(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> int:
    raw = spark.read.schema(RAW_SCHEMA).parquet(args.source)
    table = flat_table(spark, args.table)
    match args.load:
        case "refresh":
            flat.full_refresh(table, raw, settings)
        case "incremental":
            flat.load_incremental(table, raw)
        case "append":
            flat.load_incremental(table, raw, flat.Strategy.APPEND)
        case "backfill":
            flat.backfill(table, raw).filter("rewritten").show()
        case "mirror":
            Mirror(table, args.source).refresh()
        case "events":
            upserts.merge_events(upserts.event_table(spark, args.table), flatten(raw))
        case "profiles":
            profiles = upserts.profile_table(spark, args.table)
            upserts.merge_profiles(profiles, flatten(raw, ["content"], [PROFILE]))
        case "follows":
            follows = upserts.follow_table(spark, args.table)
            upserts.merge_follows(follows, flatten(raw, ["tags"], [CONTACT_LIST]))
        case "activity":
            activity = upserts.activity_table(spark, f"{args.table}/days")
            ledger = upserts.activity_ledger(spark, f"{args.table}/ledger")
            upserts.merge_activity(activity, ledger, flatten(raw, body=[]), settings)
        case "sketches":
            upserts.merge_sketches(
                upserts.sketch_table(spark, args.table), flatten(raw, body=[])
            )
    return 0


def _arrivals(spark: SparkSession, args: argparse.Namespace, _: Settings) -> int:
    record_arrivals(spark, args.source)
    return 0


def _stream(spark: SparkSession, args: argparse.Namespace, settings: Settings) -> int:
    job_factory = STREAMS[args.stream]
    job = job_factory(
        spark, args.folder, **_filter_kwargs(job_factory, settings=settings)
    )
    raw = stream_raw(spark, args.source, maxBytesPerTrigger=args.batch_bytes)
    job.start(raw, args.every, args.partitions).awaitTermination()
    job.result().show()
    return 0


def _build_parser() -> argparse.ArgumentParser:
    session = argparse.ArgumentParser(add_help=False)
    session.add_argument(
        "--local", type=int, metavar="CORES", help="run on this machine"
    )
    session.add_argument(
        "--conf", type=_assignment, action="append", default=[], help="Spark KEY=VALUE"
    )
    session.add_argument(
        "--today", type=date.fromisoformat, default=datetime.now(UTC).date()
    )
    session.add_argument(
        "--set",
        type=_setting,
        action="append",
        default=[],
        help="a setting, such as lookback_days=7 or action_weights=7:2,9735:10",
    )
    target = argparse.ArgumentParser(add_help=False, parents=[session])
    target.add_argument(
        "--target", default="stage", help="prod gets one schema per layer"
    )
    target.add_argument(
        "--location", required=True, help="the folder of the target's tables"
    )
    target.add_argument("--schema", default=Target.default_schema)
    target.add_argument("--shared-schemas", nargs="*", default=Target.shared_schemas)
    selection = argparse.ArgumentParser(add_help=False, parents=[target])
    selection.add_argument(
        "--select", nargs="+", help="models; +name adds those that it reads"
    )
    selection.add_argument(
        "--not-null",
        nargs="+",
        default=(),
        metavar="MODEL.COLUMN",
        help="further data tests",
    )
    selection.add_argument(
        "--declare",
        type=_declarations,
        default=(),
        help="a JSON file of descriptions and tests",
    )

    parser = argparse.ArgumentParser(prog="relaylens", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the batch jobs")

    def add_command(
        name: str,
        handler: Callable[..., int],
        parent: argparse.ArgumentParser,
        help_text: str,
    ):
        subparser = subparsers.add_parser(name, parents=[parent], help=help_text)
        subparser.set_defaults(action=handler)
        return subparser.add_argument

    add_arg = add_command("run", _run, session, "run a batch job")
    add_arg("job", choices=jobs(), metavar="JOB")
    add_arg("--data", required=True, help="the folder of the source tables")
    add_arg(
        "--output",
        help="a new folder for the result; without it the first rows are shown",
    )
    add_arg(
        "--folder",
        help="a new folder for the files that the job itself writes, such as an export",
    )

    add_arg = add_command(
        "build", _build, selection, "publish models to the catalog and test them"
    )
    add_arg("--source", required=True, help="the raw event table")
    add_arg("--full-refresh", action="store_true", help="rebuild the flat table")
    add_arg(
        "--strategy",
        type=flat.Strategy,
        choices=list(flat.Strategy),
        default="replace_days",
    )
    add_arg(
        "--as-tables",
        nargs="+",
        default=(),
        metavar="MODEL",
        help="store these models instead of making views",
    )

    add_command("test", _test, selection, "run the data tests of published models")

    add_arg = add_command(
        "clock", _clock, target, "set the date from which rolling views count"
    )
    add_arg(
        "date",
        nargs="?",
        type=date.fromisoformat,
        help="without it they follow the real UTC date again",
    )

    add_arg = add_command(
        "land", _land, session, "append a delivery to the raw event table, once"
    )
    add_arg("name", help="the delivery's name, by which it is recognised")
    add_arg("--source", required=True, help="the delivery's raw rows")
    add_arg("--table", required=True, help="the folder of the raw event table")

    add_arg = add_command(
        "upkeep",
        _upkeep,
        session,
        "expire the flat table's old days and merge its small files",
    )
    add_arg("--table", required=True, help="the folder of the table")
    add_arg("--keep-days", type=int, default=DEFAULTS.full_refresh_days)
    add_arg(
        "--file-bytes",
        type=int,
        default=upkeep.FILE_BYTES,
        help="the size that merged files aim at",
    )

    add_arg = add_command("seed", _seed, target, "load a CSV seed into the schema raw")
    add_arg("file")
    add_arg("--table", default="event_kinds")
    add_arg("--columns", default=KINDS_SCHEMA, help="the seed's schema")

    add_arg = add_command(
        "load", _load, session, "load the flat table, or merge a delivery into a table"
    )
    add_arg("load", choices=LOAD_COMMANDS)
    add_arg(
        "--source",
        required=True,
        help="raw rows: all for the flat table, the new ones for a merge",
    )
    add_arg("--table", required=True, help="the folder of the table")

    add_arg = add_command(
        "arrivals",
        _arrivals,
        session,
        "record each raw file's latest arrival, for lookbacks to skip by",
    )
    add_arg("--source", required=True, help="the raw event table")

    add_arg = add_command("stream", _stream, session, "run or resume a streaming job")
    add_arg("stream", choices=STREAMS)
    add_arg("--source", required=True, help="the folder in which raw files land")
    add_arg(
        "--folder", required=True, help="the folder of the job's tables and checkpoint"
    )
    add_arg(
        "--every",
        help='an interval such as "1 minute"; without it the job ends once caught up',
    )
    add_arg(
        "--partitions",
        type=int,
        help="the parts of the state, fixed at the first start",
    )
    add_arg(
        "--batch-bytes",
        type=int,
        default=2**36,
        help="the most input that one batch takes",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit status, which is 1 if a data test failed."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if (
        args.command == "run"
        and args.folder
        and not _filter_kwargs(jobs()[args.job], folder=args.folder)
    ):
        parser.error(f"{args.job} takes no --folder; use --output for its result")
    if args.command == "list":
        for name, job in jobs().items():
            print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("relaylens").setLevel(logging.INFO)
    settings = Settings(today=args.today, **dict(args.set))
    with clearing_steps():
        return args.action(start_session(args.local, dict(args.conf)), args, settings)

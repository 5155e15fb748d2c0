"""CLI that exposes each command and plan as a subcommand, with its parameters as options."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from zoneinfo import available_timezones

from pyspark.sql import DataFrame

import eventmill
from eventmill.catalog import COMMANDS, PLANS
from eventmill.commands.tables import TABLE_KINDS
from eventmill.folders import scratch_scope
from eventmill.session import build_session
from eventmill.vocabulary import TriggerNames

_SIZE_UNITS = {"k": 1024, "m": 1024**2, "g": 1024**3}


def byte_size(text: str) -> int:
    """Parse a byte count with an optional k, m or g suffix (powers of 1024)."""
    unit = _SIZE_UNITS.get(text[-1:].lower())
    return int(text[:-1]) * unit if unit else int(text)


def trigger_names(text: str) -> TriggerNames:
    """Parse a JSON object of event name lists that override the ``TriggerNames`` defaults."""
    overrides = json.loads(text)
    if not all(isinstance(names, list) for names in overrides.values()):
        raise argparse.ArgumentTypeError("each role takes a list of event names")
    return TriggerNames(**{role: tuple(names) for role, names in overrides.items()})


def bucket_root(text: str) -> tuple[str, str]:
    """Parse ``NAME=FOLDER`` into a bucket name and its storage root."""
    name, _, root = text.partition("=")
    if not name or not root:
        raise argparse.ArgumentTypeError(f"{text} is not like uploads=hdfs:///landing")
    return name, root


def time_zone(text: str) -> str:
    """Validate a time zone name. An unknown zone would fail every CSV row's timestamp check."""
    if text != "UTC" and text not in available_timezones():
        raise argparse.ArgumentTypeError(
            f"{text} is not a time zone like Europe/Berlin"
        )
    return text


def _time_option(description: str) -> dict:
    return {
        "type": datetime.fromisoformat,
        "help": f"UTC time {description} (default: %(default)s)",
    }


_OPTIONS = {
    "bucket": {"help": "folder of uploaded files, or a .parquet table that holds them"},
    "budgets": {
        "type": byte_size,
        "nargs": "+",
        "help": "sizes, such as 32768, 512k or 1000m",
    },
    "checkpoint": {"help": "folder where progress is saved; use it again to resume"},
    "cutoff": _time_option("from which the model must not learn"),
    "data_dir": {"help": "folder of input tables"},
    "errors": {"help": "folder of the error log"},
    "events": {"help": "folder of the event table"},
    "every": {
        "help": "keep running, with a batch every so often, such as '10 seconds'"
    },
    "file_size": {
        "type": byte_size,
        "help": "size of the merged files (default: 128m)",
    },
    "kind": {"choices": list(TABLE_KINDS), "help": "what the table holds"},
    "known_until": _time_option("up to which the events are complete"),
    "label": {"help": "name of this run; a run of the same name adds nothing twice"},
    "last_run": _time_option("of the refresh before this one"),
    "notifications": {
        "help": "Parquet folder of upload notifications; else the bucket is watched"
    },
    "opened_before": _time_option("before which the scored users first opened the app"),
    "opened_from": _time_option("from which the scored users first opened the app"),
    "output": {"help": "new folder for the files"},
    "profiles": {"help": "folder of the profile table"},
    "records": {"help": "Parquet table of landed app records"},
    "retain_from": _time_option(
        "since which a user must have been seen in order to stay"
    ),
    "roots": {
        "type": bucket_root,
        "nargs": "+",
        "help": "NAME=FOLDER for each of several buckets",
    },
    "rows": {"help": "Parquet table of landed subscription rows"},
    "since": {"type": datetime.fromisoformat, "help": "UTC time to start from"},
    "size": {"type": byte_size, "help": "such as 32768, 512k or 1000m (default: 10m)"},
    "source": {"help": "the table, log, file or folder to read"},
    "statement": {"help": "SQL query over the tables unified_events and profiles"},
    "stop_at": _time_option("of the last notifications before the stop"),
    "strict": {
        "action": "store_true",
        "help": "let the first bad element end its member",
    },
    "table": {"help": "folder of the stored table"},
    "topic": {"help": "folder of the trigger topic"},
    "trigger_names": {
        "type": trigger_names,
        "help": 'such as \'{"inserts": ["signup"]}\'',
    },
    "user_buckets": {
        "type": int,
        "help": "folders of users per day (default: by size)",
    },
    "user_id": {"help": "the user's exact id"},
    "users": {"help": "text file, or folder of them, with one user id per line"},
    "warehouse": {"help": "folder that records the names of the tables"},
    "zone": {
        "type": time_zone,
        "help": "zone of the times in CSV files (default: %(default)s)",
    },
}


def build_parser() -> argparse.ArgumentParser:
    """Build the parser for ``eventmill COMMAND ...`` and ``eventmill plan PLAN ...``."""
    parser = argparse.ArgumentParser(prog="eventmill", description=eventmill.__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit gives one")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, command in COMMANDS.items():
        _add_subcommand(commands, name.replace("_", "-"), command)
    plan_help = "Compute a report, an audit or a model, or try out a job, over a folder of tables."
    plan_parser = commands.add_parser("plan", help=plan_help, description=plan_help)
    plans = plan_parser.add_subparsers(required=True, metavar="PLAN")
    for name, plan in PLANS.items():
        _add_subcommand(plans, name, plan)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand. Write any resulting DataFrame to ``--output`` if set, or show it."""
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("eventmill").setLevel(logging.INFO)
    function = options.pop("function")
    result_path = options.pop("result_path", None)
    spark = build_session(options.pop("master"))
    with scratch_scope(spark):
        result = function(spark, **options)
        if result_path:
            result.write.parquet(result_path)
        elif result is not None:
            result.show(truncate=40)


def _add_subcommand(subparsers, name: str, function: Callable) -> None:
    description = inspect.getdoc(function)
    signature = inspect.signature(function)
    parser = subparsers.add_parser(
        name,
        help=description.splitlines()[0],
        description=description,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    parser.set_defaults(function=function)
    _, *parameters = signature.parameters.values()
    for parameter in parameters:
        is_required = parameter.default is parameter.empty
        parser.add_argument(
            f"--{parameter.name.replace('_', '-')}",
            **({"required": True} if is_required else {"default": parameter.default}),
            **_OPTIONS[parameter.name],
        )
    if signature.return_annotation is DataFrame:
        parser.add_argument(
            "--output",
            dest="result_path",
            metavar="OUTPUT",
            help="new folder for the result as Parquet; else its first rows are shown",
        )

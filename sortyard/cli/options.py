"""Shared CLI options, and helpers that build library objects from the parsed arguments."""

import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from sortyard.operators.cities import DEFAULT_CITY_KEYS
from sortyard.operators.packing import BODY_BYTES
from sortyard.operators.staging import Measured
from sortyard.schema import RECORD_KEY, SINK_ROUTES
from sortyard.sinks.endpoint import Endpoint, dry_run, http_post
from sortyard.sinks.folders import Folder, Sink
from sortyard.sinks.rest_tables import RequestJournal, RestTables
from sortyard.sinks.tables import OnError
from sortyard.sources.tables import DataFolder
from sortyard.sources.text_files import TextFiles
from sortyard.sources.topics import topic_at
from sortyard.streaming.running import Trigger
from sortyard.streaming.table_routing import BATCH_SECONDS

# Read the key from the environment, because command lines are visible to other users on the host.
ACCESS_KEY_VARIABLE = "SORTYARD_ACCESS_KEY"

Option = Callable[[ArgumentParser], object]
Run = Callable[[Namespace], None]


@dataclass(frozen=True)
class Command:
    """A CLI subcommand. Its name and help text come from the handler's name and docstring."""

    run: Run
    options: Sequence[Option]

    @property
    def name(self) -> str:
        """The subcommand name as typed on the command line."""
        return self.run.__name__.replace("_", "-")


def command(*options: Option) -> Callable[[Run], Command]:
    """Turn the decorated function into a subcommand that accepts ``options``."""
    return lambda handler: Command(handler, options)


def option(flag: str, meaning: str, **settings: Any) -> Option:
    """Define an argument. ``settings`` are forwarded to ``ArgumentParser.add_argument``."""
    return lambda parser: parser.add_argument(flag, help=meaning, **settings)


required_option = partial(option, required=True)
flag_option = partial(option, action="store_true")

_json_folder = partial(Folder, format="json")

DATA = required_option("--data", "folder that holds the Parquet tables")
TOPIC = required_option(
    "--topic", "raw topic: kafka://SERVERS/NAME[?OPTIONS] or a folder", type=topic_at
)
CHECKPOINT = required_option("--checkpoint", "folder that keeps the job's progress")
OUTPUT = required_option("--output", "folder to write to")
RESULT = option("--output", "new Parquet table for the result, instead of a preview")
QUARANTINE = required_option(
    "--quarantine", "folder for the rows that are set aside", type=Folder
)
FALLBACK = option("--fallback", "copies to use where reading fails", type=TextFiles)
SOURCE = (
    required_option("--source", "CSV file, folder or pattern, as a URI"),
    flag_option("--public", "read a bucket without credentials"),
)
CITIES = (
    required_option("--cities", "pipe-delimited city list", type=TextFiles),
    option(
        "--always-listed",
        "cities to add (%(default)s)",
        nargs="*",
        default=DEFAULT_CITY_KEYS,
    ),
    flag_option(
        "--allow-missing-cities", "if the list cannot be read, match nothing and go on"
    ),
)
TRIGGER = (
    option(
        "--interval",
        "seconds per batch (%(default)s)",
        type=float,
        default=BATCH_SECONDS,
    ),
    flag_option("--once", "stop when all that is there is done"),
)
SINKS = (
    option(
        "--usa-folder",
        "folder for accepted customers, as JSON lines",
        type=_json_folder,
    ),
    option("--usa-topic", "topic for accepted customers", type=topic_at),
    option("--alerts-folder", "folder for alerts, as JSON lines", type=_json_folder),
    option("--alerts-topic", "topic for the payloads of alerts", type=topic_at),
)
TABLES = (
    required_option(
        "--endpoint", f"base URL; its key is read from {ACCESS_KEY_VARIABLE}"
    ),
    required_option(
        "--journal", "folder that records every request", type=RequestJournal
    ),
    option(
        "--on-error",
        "what a failed request or batch does to the job (%(default)s)",
        type=OnError,
        choices=OnError,
        default=OnError.STOP,
    ),
    option(
        "--retries", "further tries while the endpoint is busy", type=int, default=0
    ),
    option("--max-connections", "most requests in flight at a time", type=int),
    flag_option(
        "--unique",
        f"the tables have the unique key ({', '.join(RECORD_KEY)}); send it too",
    ),
    option(
        "--body-bytes",
        "most bytes in a request (%(default)s)",
        type=int,
        default=BODY_BYTES,
    ),
    flag_option(
        "--isolate-refused",
        "split a refused request, to lose only the records at fault",
    ),
    flag_option("--keep-nulls", "write null fields out"),
    flag_option(
        "--dry-run",
        "record bodies and send nothing; use a journal and checkpoint of its own",
    ),
)


def spark() -> SparkSession:
    """Get or create the SparkSession, using any configuration passed to ``spark-submit``."""
    return SparkSession.builder.appName("sortyard").getOrCreate()


def data(args: Namespace) -> DataFolder:
    """Return the folder of tables specified by the ``DATA`` option."""
    return DataFolder(spark(), args.data)


def messages(args: Namespace) -> DataFrame:
    """Read the topic specified by the ``TOPIC`` option as a stream."""
    return args.topic.read_stream(spark())


def source(args: Namespace) -> TextFiles:
    """Return the CSV files specified by the ``SOURCE`` options."""
    return TextFiles.public(args.source) if args.public else TextFiles(args.source)


def cities(args: Namespace) -> Measured:
    """Load the city keys from the list specified by the ``CITIES`` options."""
    required = not args.allow_missing_cities
    return args.cities.load_cities(spark(), args.always_listed, required=required)


def trigger(args: Namespace) -> Trigger:
    """Build the micro-batch trigger from the ``TRIGGER`` options."""
    return Trigger(args.interval, until_caught_up=args.once)


def sinks(args: Namespace) -> dict[str, Sink]:
    """Return the sinks configured by the ``SINKS`` options, or exit if there are none."""
    configured_sinks = {
        name: sink for name in SINK_ROUTES if (sink := getattr(args, name))
    }
    if not configured_sinks:
        raise SystemExit("name at least one folder or topic to route to")
    return configured_sinks


def tables(args: Namespace) -> RestTables:
    """Build the client for the REST-backed database tables from the ``TABLES`` options."""
    access_key = os.environ.get(ACCESS_KEY_VARIABLE, "")
    if not (access_key or args.dry_run):
        raise SystemExit(f"set {ACCESS_KEY_VARIABLE} to the endpoint's access key")
    endpoint = Endpoint(
        args.endpoint,
        access_key,
        transport=dry_run if args.dry_run else http_post,
        retries=args.retries,
        unique_key=RECORD_KEY if args.unique else (),
    )
    return RestTables(
        endpoint,
        args.journal,
        keep_nulls=args.keep_nulls,
        record_bodies=args.dry_run,
        max_connections=args.max_connections,
        body_bytes=args.body_bytes,
        isolate_refused=args.isolate_refused,
    )


def write_or_show(df: DataFrame, args: Namespace) -> None:
    """Write ``df`` as Parquet if the ``RESULT`` option is set, otherwise show its first rows."""
    if args.output:
        df.write.parquet(args.output)
    else:
        df.show()

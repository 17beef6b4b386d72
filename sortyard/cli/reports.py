"""Reporting commands: predefined queries, snapshots of streaming tables, and the classifier."""

import inspect
from argparse import Namespace

from sortyard.cli import options as opt
from sortyard.cli.options import command
from sortyard.cli.routing import FOLLOWERS
from sortyard.jobs.domestic_model import DomesticModel
from sortyard.plans.catalogue import QUERIES
from sortyard.streaming.monitors import ProducerSessions

_READERS = {**FOLLOWERS, "producer-runs": ProducerSessions}
_MODEL = opt.required_option("--model", "folder of the saved classifier")


@command()
def queries(given: Namespace) -> None:
    """List the predefined queries."""
    width = max(map(len, QUERIES))
    for name, query_fn in QUERIES.items():
        print(f"{name:{width}}  {inspect.getdoc(query_fn)}")


@command(
    opt.option("name", "see 'queries'", choices=QUERIES, metavar="NAME"),
    opt.DATA,
    opt.RESULT,
)
def query(given: Namespace) -> None:
    """Run a predefined query on a folder of Parquet tables."""
    opt.write_or_show(QUERIES[given.name](opt.spark(), given.data), given)


@command(
    opt.option("kind", "what is kept there", choices=_READERS),
    opt.required_option("--table", "the output folder of the follower"),
    opt.RESULT,
)
def snapshot(given: Namespace) -> None:
    """Read a stream consumer's output as of its last completed batch."""
    opt.write_or_show(_READERS[given.kind](given.table).read(opt.spark()), given)


@command(opt.DATA, _MODEL)
def train_domestic(given: Namespace) -> None:
    """Train the domestic location classifier on the location_reviews table and save it."""
    data = opt.data(given)
    DomesticModel.train(data["location_reviews"], data["city_lines"], given.model)


@command(
    _MODEL,
    opt.required_option("--table", "Parquet table with a location column"),
    opt.RESULT,
)
def score_domestic(given: Namespace) -> None:
    """Score each row of a table with the probability that its location is domestic."""
    spark = opt.spark()
    model = DomesticModel.load(spark, given.model)
    opt.write_or_show(model.score(spark.read.parquet(given.table)), given)

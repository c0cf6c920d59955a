"""The command line: batch jobs, incremental stores, streaming jobs and the ready-made queries."""

from __future__ import annotations

import argparse
import inspect
import pkgutil
import sys
from collections.abc import Callable, Mapping, Sequence
from importlib import import_module
from numbers import Real

from pyspark.sql import DataFrame, SparkSession

from shelfrank import queries
from shelfrank.config import DEFAULTS, Settings, Weights
from shelfrank.incremental.catalog import CatalogStore
from shelfrank.incremental.event_store import EventStore
from shelfrank.incremental.item_graph import ItemGraphStore
from shelfrank.incremental.preferences import PreferenceStore
from shelfrank.incremental.shop import ShopStore
from shelfrank.operators.tradeoff import DEFAULT_BUDGET
from shelfrank.plans import jobs
from shelfrank.plans.retrieval import ItemModel
from shelfrank.session import get_session
from shelfrank.sources.csv_exports import Exports
from shelfrank.sources.files import require_path
from shelfrank.sources.stored import publish
from shelfrank.sources.tables import read_with_schema
from shelfrank.streaming.conversion import CartConversion, ListYield
from shelfrank.streaming.intake import DropRepeats, Ingest
from shelfrank.streaming.popularity import WindowPopularity
from shelfrank.streaming.preferences import LivePreferences, LiveRecommendations
from shelfrank.streaming.robots import RobotAlerts
from shelfrank.streaming.sessions import VisitorSessions

STORES = {
    "events": EventStore,
    "preferences": PreferenceStore,
    "item-graph": ItemGraphStore,
    "catalog": CatalogStore,
    "shop": ShopStore,
}
STREAMS = {
    "ingest": Ingest,
    "drop-repeats": DropRepeats,
    "preferences": LivePreferences,
    "popularity": WindowPopularity,
    "sessions": VisitorSessions,
    "robot-alerts": RobotAlerts,
    "cart-conversion": CartConversion,
    "list-yield": ListYield,
    "recommendations": LiveRecommendations,
}
NUMERIC_SETTINGS = [
    name for name, value in vars(DEFAULTS).items() if isinstance(value, Real)
]

Tables = Mapping[str, DataFrame]


def available_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """The public functions of the query modules, by name."""
    names = (module.name for module in pkgutil.iter_modules(queries.__path__))
    modules = (
        import_module(f"{queries.__name__}.{name}")
        for name in names
        if name != "inputs" and not name.endswith("_sql")
    )
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def weights(text: str) -> Weights:
    """Parse a value such as ``preference=0.6,recency=0.4``."""
    named = (part.split("=") for part in text.split(","))
    return Weights(**{name: float(value) for name, value in named})


def _settings(args: argparse.Namespace) -> Settings:
    return Settings(
        **{name: getattr(args, name) for name in (*NUMERIC_SETTINGS, "weights")}
    )


def _job_arguments(args: argparse.Namespace) -> tuple[jobs.Shop, str, Settings]:
    shop = jobs.Shop(args.log, args.format, args.catalog, args.skip_refused)
    return shop, args.output, _settings(args)


def _process(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Turn a log into weighted interactions and the preference matrix."""
    return jobs.process_log(spark, *_job_arguments(args))


def _split(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Split a log into train events and held-out purchases."""
    return jobs.split_log(spark, *_job_arguments(args))


def _evaluate(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Compare behavioral and margin-aware lists on held-out purchases."""
    return jobs.evaluate_log(spark, *_job_arguments(args), args.max_visitors)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Give every interaction the preference, popularity and recency that held just before it."""
    return jobs.backfill_log(spark, *_job_arguments(args))


def _abtest(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Deal visitors to two rankers and report the difference in yield day by day."""
    return jobs.run_ab_test(
        spark,
        *_job_arguments(args),
        lists_path=args.lists,
        control=args.control,
        treatment=args.treatment,
        salt=args.salt,
    )


def _tradeoff(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Reorder supplied lists for the most margin within a shop-wide relevance budget."""
    return jobs.trade_relevance_for_margin(
        spark, args.lists, args.catalog, args.output, args.budget, args.top_k
    )


def _recommend(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Build every visitor's list for serving."""
    return jobs.recommend_from_log(spark, *_job_arguments(args))


def _rebuild(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Build every visitor's list from the tables of a shop store, without the log."""
    return jobs.recommend_from_store(spark, args.store, args.output, _settings(args))


def _freeze(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Save the item statistics that the stream of recommendations serves from."""
    return jobs.freeze_item_model(spark, *_job_arguments(args))


def _audit(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Account for every line of CSV exports and quarantine the rejected ones."""
    return jobs.audit_exports(Exports.in_folder(spark, args.exports), args.output)


def _apply(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Merge one Parquet delivery into a store. The same path again changes nothing."""
    require_path(spark, args.delivery)
    store = STORES[args.store](spark, args.output)
    if args.opening and isinstance(store, CatalogStore):
        store.open_with(read_with_schema(spark, args.opening, "item_catalog"))
    store.apply(
        spark.read.parquet(args.delivery), args.name or args.delivery.rstrip("/")
    )
    return {args.store: store.read()}


def _load_side_inputs(spark: SparkSession, args: argparse.Namespace) -> list:
    """What the chosen streaming job needs besides events."""

    def path(option: str) -> str:
        if not getattr(args, option):
            raise ValueError(f"The {args.job} stream needs --{option}")
        return getattr(args, option)

    if STREAMS[args.job] is LiveRecommendations:
        return [ItemModel.load(spark, path("model"))]
    if STREAMS[args.job] is ListYield:
        lists = read_with_schema(spark, path("lists"), "ranker_lists")
        return [lists, read_with_schema(spark, path("catalog"), "item_catalog")]
    return []


def _stream(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Run a streaming job over a folder of arriving Parquet event files."""
    job = STREAMS[args.job](spark, args.output, *_load_side_inputs(spark, args))
    job.start(args.inbox, args.every).awaitTermination()
    return {args.job: job.result()}


def _query(spark: SparkSession, args: argparse.Namespace) -> Tables:
    """Run a ready-made query over a folder of shop tables."""
    result = available_queries()[args.name](spark, args.data_dir)
    return {args.name: publish(result, args.output) if args.output else result}


def build_parser() -> argparse.ArgumentParser:
    """The parser of all commands."""
    parser = argparse.ArgumentParser(prog="shelfrank", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(run: Callable) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            run.__name__[1:], help=run.__doc__, description=run.__doc__
        )
        sub.add_argument(
            "--show", type=int, default=10, help="rows of each result to print"
        )
        sub.add_argument(
            "--output", required=run is not _query, help="folder for the results"
        )
        sub.set_defaults(run=run)
        return sub

    process, split, backfill, evaluate, abtest, recommend, freeze = map(
        command, (_process, _split, _backfill, _evaluate, _abtest, _recommend, _freeze)
    )
    for sub in (process, split, backfill, evaluate, abtest, recommend, freeze):
        sub.add_argument("log", help="file or folder of events")
        sub.add_argument("--format", choices=jobs.FORMATS, default="csv")
        sub.add_argument(
            "--skip-refused", action="store_true", help="skip CSVs that lack a column"
        )
        sub.set_defaults(catalog=None, **vars(DEFAULTS))
    for sub in (evaluate, abtest, recommend, freeze):
        sub.add_argument(
            "--catalog", help="Parquet item catalog; default: stand-in margins"
        )
    rebuild = command(_rebuild)
    rebuild.add_argument("store", help="the output folder of 'apply shop'")
    rebuild.set_defaults(**vars(DEFAULTS))
    # A command offers only the settings that it acts on.
    unused = {evaluate: (), recommend: ("test_ratio",), freeze: ("test_ratio",)}
    for sub, left_out in {**unused, rebuild: ("test_ratio", "robot_guard")}.items():
        sub.add_argument(
            "--weights", type=weights, help="such as preference=0.6,recency=0.4"
        )
        for name in (name for name in NUMERIC_SETTINGS if name not in left_out):
            kind = type(getattr(DEFAULTS, name))
            sub.add_argument(
                f"--{name.replace('_', '-')}", type=kind, help="default: %(default)s"
            )
    split.add_argument("--test-ratio", type=float, help="default: %(default)s")
    evaluate.add_argument(
        "--max-visitors", type=int, help="evaluate only the first buyers"
    )
    backfill.add_argument("--half-life-days", type=float, help="default: %(default)s")
    abtest.add_argument("--lists", required=True, help="Parquet lists of the rankers")
    abtest.add_argument(
        "--control", required=True, help="the ranker of the control arm"
    )
    abtest.add_argument(
        "--treatment", required=True, help="the ranker of the treatment arm"
    )
    abtest.add_argument("--salt", default="", help="deals the visitors differently")
    abtest.add_argument("--top-k", type=int, help="default: %(default)s")

    tradeoff = command(_tradeoff)
    tradeoff.add_argument("lists", help="Parquet lists of the rankers")
    tradeoff.add_argument("--catalog", required=True, help="Parquet item catalog")
    tradeoff.add_argument(
        "--budget", type=float, help="relevance to give up; default: %(default)s"
    )
    tradeoff.add_argument("--top-k", type=int, help="default: %(default)s")
    tradeoff.set_defaults(budget=DEFAULT_BUDGET, top_k=DEFAULTS.top_k)

    command(_audit).add_argument("exports", help="file or folder of CSV exports")

    apply = command(_apply)
    apply.add_argument("store", choices=STORES)
    apply.add_argument("delivery", help="file or folder of new rows")
    apply.add_argument(
        "--opening", help="Parquet catalog that the catalog store starts from"
    )
    apply.add_argument("--name", help="identifies the delivery in place of its path")

    stream = command(_stream)
    stream.add_argument("job", choices=STREAMS)
    stream.add_argument("inbox", help="folder in which event files arrive")
    stream.add_argument(
        "--every", help="such as '5 minutes'; default: catch up and stop"
    )
    stream.add_argument(
        "--model", help="for recommendations: the output of the freeze command"
    )
    stream.add_argument("--lists", help="for list-yield: Parquet lists of the rankers")
    stream.add_argument("--catalog", help="for list-yield: Parquet item catalog")

    query = command(_query)
    query.add_argument(
        "name", choices=available_queries(), metavar="name", help="%(choices)s"
    )
    query.add_argument(
        "data_dir", help="folder that holds <table>.parquet for each input table"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command, print the first rows of its results, and return the exit status."""
    args = build_parser().parse_args(argv)
    try:
        results = args.run(get_session(), args)
    except (FileNotFoundError, ValueError) as problem:
        print(f"shelfrank: {problem}", file=sys.stderr)
        return 1
    for name, rows in results.items():
        if args.show:
            print(name)
            rows.show(args.show, truncate=False)
    return 0

"""Command-line interface to list or run queries, look up bookings, run jobs or streams, and roll back releases."""

import argparse
import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from leashline import catalog, rules
from leashline.demand.model import DemandModel
from leashline.demand.scoring import forecast_week, score_demand
from leashline.demand.training import train_demand_model
from leashline.marketplace.lookup import look_up_bookings
from leashline.operators.statistics import profile_tables
from leashline.plans.booking_feed import BookingStore, ingest_feed
from leashline.plans.booking_history import BookingHistory
from leashline.plans.both_models import build_quotes
from leashline.plans.cleaning import publish_clean_dataset
from leashline.plans.dashboard import refresh_dashboard
from leashline.plans.exploration import explore
from leashline.plans.exports import export_dataset, export_features
from leashline.plans.intake import take_in_requests
from leashline.plans.model_release import release_surge_model
from leashline.plans.refresh import full_refresh
from leashline.plans.walker_totals import update_walker_totals
from leashline.pricing.model import SurgeModel
from leashline.pricing.scoring import price_schedule, score_price
from leashline.pricing.training import train_surge_model
from leashline.reports.bookings import DEFAULT_LISTING_LIMIT, MAX_LISTING_LIMIT
from leashline.session import get_session
from leashline.sources.formats import write_csv, write_json, write_parquet
from leashline.sources.releases import ReleaseStore
from leashline.sources.tables import (
    MULTI_LINE_SETTING,
    STANDARD_SERVICES_SETTING,
    Tables,
)
from leashline.streaming.aggregates import slot_counts, walker_ratings
from leashline.streaming.feed_revenue import feed_revenue
from leashline.streaming.quotes import price_quotes
from leashline.streaming.review_match import review_match
from leashline.streaming.runtime import StreamJob, read_stream
from leashline.streaming.sessions import walk_sessions


@dataclass(frozen=True)
class JobContext:
    """Inputs and options available to a job. An option is required only when a job accesses it."""

    spark: SparkSession
    options: argparse.Namespace

    def option(self, name: str):
        value = getattr(self.options, name)
        if value is None:
            raise SystemExit(f"{self.options.name} needs --{name.replace('_', '-')}")
        return value

    @property
    def tables(self) -> Tables:
        return Tables(self.spark, self.option("input"))

    @property
    def out(self) -> str:
        return self.option("output")

    @property
    def services(self) -> DataFrame:
        return self.tables["service_catalog"]

    @property
    def demand(self) -> DemandModel:
        return DemandModel.load(self.spark, self.option("demand_model"))

    @property
    def surge(self) -> SurgeModel:
        return SurgeModel.load(self.spark, self.option("surge_model"))

    @property
    def period(self) -> tuple[int, int]:
        return self.options.month, self.options.year

    def stream(self, name: str) -> DataFrame:
        return read_stream(self.spark, self.option("inbox"), name)


def _merge_change_feed(
    ctx: JobContext, store: BookingStore | BookingHistory
) -> DataFrame:
    if not store.exists():
        store.initialize(ctx.tables["bookings"])
    store.merge(ctx.tables["booking_feed"])
    return store.read()


JOBS: dict[str, Callable[[JobContext], DataFrame]] = {
    "explore": lambda ctx: explore(ctx.tables, ctx.out),
    "export-dataset": lambda ctx: profile_tables(export_dataset(ctx.tables, ctx.out)),
    "export-features": lambda ctx: export_features(ctx.tables["bookings"], ctx.out),
    "ingest-feed": lambda ctx: ingest_feed(ctx.tables["booking_feed"], ctx.out),
    "merge-feed": lambda ctx: _merge_change_feed(ctx, BookingStore(ctx.spark, ctx.out)),
    "booking-history": lambda ctx: _merge_change_feed(
        ctx, BookingHistory(ctx.spark, ctx.out)
    ),
    "clean-dataset": lambda ctx: publish_clean_dataset(ctx.tables, ctx.out),
    "intake": lambda ctx: take_in_requests(ctx.tables, ctx.out),
    "walker-totals": lambda ctx: update_walker_totals(ctx.tables, ctx.out),
    "train-demand": lambda ctx: train_demand_model(ctx.tables["bookings"], ctx.out),
    "train-pricing": lambda ctx: train_surge_model(ctx.tables["bookings"], ctx.out),
    "release-pricing": lambda ctx: release_surge_model(ctx.tables, ctx.out),
    "score-demand": lambda ctx: score_demand(
        ctx.demand, ctx.tables["demand_requests"], ctx.out
    ),
    "score-price": lambda ctx: score_price(
        ctx.surge, ctx.tables["price_requests"], ctx.services, ctx.out
    ),
    "quote": lambda ctx: build_quotes(
        ctx.demand,
        ctx.surge,
        ctx.tables["price_requests"],
        ctx.services,
        ctx.out,
        *ctx.period,
    ),
    "forecast-week": lambda ctx: write_json(
        forecast_week(ctx.demand, *ctx.period), f"{ctx.out}/heatmap"
    ),
    "price-schedule": lambda ctx: write_json(
        price_schedule(ctx.surge, ctx.services, ctx.options.month),
        f"{ctx.out}/schedule",
    ),
    "dashboard": lambda ctx: refresh_dashboard(
        ctx.tables, ctx.demand, ctx.surge, ctx.out, *ctx.period
    ),
    "full-refresh": lambda ctx: full_refresh(ctx.tables, ctx.out),
}

STREAMS: dict[str, Callable[[JobContext], StreamJob]] = {
    "slot-counts": lambda ctx: slot_counts(ctx.stream("bookings"), ctx.out),
    "walker-ratings": lambda ctx: walker_ratings(ctx.stream("reviews"), ctx.out),
    "feed-revenue": lambda ctx: feed_revenue(ctx.stream("booking_feed"), ctx.out),
    "walk-sessions": lambda ctx: walk_sessions(ctx.stream("gps_traces"), ctx.out),
    "review-match": lambda ctx: review_match(
        ctx.stream("bookings"), ctx.stream("reviews"), ctx.out
    ),
    "price-quotes": lambda ctx: price_quotes(
        ctx.surge, ctx.services, ctx.stream("price_requests"), ctx.out
    ),
}

_WRITERS = {"parquet": write_parquet, "csv": write_csv, "json": write_json}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.command(options)


def _create_session(options: argparse.Namespace) -> SparkSession:
    settings = {
        MULTI_LINE_SETTING: options.multi_line,
        STANDARD_SERVICES_SETTING: options.standard_services,
    }
    return get_session(
        options.master,
        {name: value for name, value in settings.items() if value is not None},
    )


def _list_queries(_: argparse.Namespace) -> None:
    for area in catalog.AREAS:
        print(area)
        for name, query in catalog.get_area_queries(area).items():
            print(f"  {name:32}{inspect.getdoc(query)}")


def _run_query(options: argparse.Namespace) -> None:
    result = catalog.get_all_queries()[options.name](
        _create_session(options), options.input
    )
    if options.output:
        result = _WRITERS[options.format](result, f"{options.output}/{options.name}")
    result.show(truncate=40)


def _look_up(options: argparse.Namespace) -> None:
    tables = Tables(_create_session(options), options.input)
    bookings = look_up_bookings(
        tables["bookings"],
        tables["walkers"],
        options.walkers,
        options.status,
        options.limit,
    )
    num_groups = len(options.walkers) or 1
    bookings.orderBy(bookings.columns[:2]).show(
        num_groups * max(options.limit, 1), truncate=40
    )


def _rollback_release(options: argparse.Namespace) -> None:
    releases = ReleaseStore(_create_session(options), options.folder)
    releases.roll_back()
    print(releases.current())


def _run_job(options: argparse.Namespace) -> None:
    JOBS[options.name](JobContext(_create_session(options), options)).show(truncate=40)


def _run_stream(options: argparse.Namespace) -> None:
    job = STREAMS[options.name](JobContext(_create_session(options), options))
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.catch_up()
        job.result().show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="leashline", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit gives one")
    parser.add_argument(
        "--multi-line",
        metavar="TABLE,...",
        help="the CSV tables whose values may hold line breaks",
    )
    parser.add_argument(
        "--standard-services",
        action="store_const",
        const="true",
        help="use these where the input has no catalog",
    )
    subparsers = parser.add_subparsers(required=True)
    subparsers.add_parser("list", help="list the queries").set_defaults(
        command=_list_queries
    )

    query_parser = subparsers.add_parser(
        "query", help="run one query and show its first rows"
    )
    query_parser.set_defaults(command=_run_query)
    query_parser.add_argument("name", choices=catalog.get_all_queries(), metavar="NAME")
    query_parser.add_argument("--input", required=True, help="folder of input tables")
    query_parser.add_argument("--output", help="store the whole result in OUTPUT/NAME")
    query_parser.add_argument("--format", choices=_WRITERS, default="parquet")

    lookup_parser = subparsers.add_parser(
        "bookings", help="show the newest bookings, of anyone or of given walkers"
    )
    lookup_parser.set_defaults(command=_look_up)
    lookup_parser.add_argument("--input", required=True, help="folder of input tables")
    lookup_parser.add_argument("--walkers", nargs="+", default=[], metavar="ID")
    lookup_parser.add_argument("--status")
    valid_limits = range(MAX_LISTING_LIMIT + 1)
    lookup_parser.add_argument(
        "--limit",
        type=int,
        choices=valid_limits,
        default=DEFAULT_LISTING_LIMIT,
        metavar=f"0-{MAX_LISTING_LIMIT}",
    )

    rollback_parser = subparsers.add_parser(
        "roll-back", help="let the previous version of a model or data set serve again"
    )
    rollback_parser.set_defaults(command=_rollback_release)
    rollback_parser.add_argument("folder")

    job_parser = subparsers.add_parser("run", help="run a job that stores its outputs")
    job_parser.set_defaults(command=_run_job)
    job_parser.add_argument("name", choices=JOBS)
    job_parser.add_argument("--demand-model", help="output folder of train-demand")
    job_parser.add_argument(
        "--month",
        type=int,
        choices=range(1, 13),
        default=rules.DEFAULT_MONTH,
        metavar="1-12",
    )
    job_parser.add_argument("--year", type=int, default=rules.DEFAULT_YEAR)

    stream_parser = subparsers.add_parser(
        "stream", help="process what has arrived since the last run"
    )
    stream_parser.set_defaults(command=_run_stream)
    stream_parser.add_argument("name", choices=STREAMS)
    stream_parser.add_argument(
        "--inbox",
        required=True,
        help="folder with one subfolder of Parquet files per table",
    )
    stream_parser.add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '1 minute'",
    )

    for subparser in (job_parser, stream_parser):
        subparser.add_argument("--input", help="folder of input tables")
        subparser.add_argument("--output", required=True, help="folder for the outputs")
        subparser.add_argument("--surge-model", help="output folder of train-pricing")
    return parser

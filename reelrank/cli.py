"""Command-line interface: `python -m reelrank JOB --data DIR --out DIR`."""

import argparse
import dataclasses
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from pathlib import Path
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession

from reelrank.layouts import Layout
from reelrank.plans import (
    catalog,
    evaluation,
    ingest,
    ratings,
    recommendations,
    scoring,
    similarity,
    statistics,
    system,
    training,
)
from reelrank.session import build_session
from reelrank.sources.log_files import LogFiles
from reelrank.sources.store import Store
from reelrank.sources.tables import Connector
from reelrank.sources.topics import FolderTopic, KafkaTopic, Topic
from reelrank.streaming import cache_recommender, logs, pages, recommender
from reelrank.streaming import model as live_model
from reelrank.streaming import ratings as live_ratings
from reelrank.streaming import statistics as live_statistics

Job = Callable[..., DataFrame]

_BATCH_MODULES = (
    ingest,
    catalog,
    ratings,
    statistics,
    training,
    recommendations,
    similarity,
    scoring,
    evaluation,
)
_STREAMING_MODULES = (
    logs,
    pages,
    recommender,
    cache_recommender,
    live_statistics,
    live_ratings,
    live_model,
    system,
)

JOBS: dict[str, Job] = {
    name: function
    for module in (*_BATCH_MODULES, *_STREAMING_MODULES)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__
    and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
}


def parse_topic(address: str) -> Topic | LogFiles:
    """Parse `kafka://HOST:PORT/TOPIC?OPTION=VALUE`, `text:DIR` for rotated logs, or a Parquet directory path."""
    if address.startswith("kafka://"):
        url = urlsplit(address)
        return KafkaTopic(url.netloc, url.path.strip("/"), dict(parse_qsl(url.query)))
    if address.startswith("text:"):
        return LogFiles(address.removeprefix("text:"))
    return FolderTopic(address)


def parse_job_settings(
    job: Job, assignments: Sequence[str], topics: Sequence[str] = ()
) -> dict[str, object]:
    """Parse strings such as `n=20`, `training.rank=50` and `app_log=text:/logs` into a job's keyword arguments."""
    settings = dict(job.__kwdefaults__ or {})
    overrides = [
        (name, _parse_value(text))
        for name, _, text in (item.partition("=") for item in assignments)
    ]
    live_topics = {
        name: parse_topic(address)
        for name, _, address in (item.partition("=") for item in topics)
    }
    if "target" in live_topics:
        overrides.append(("target", live_topics.pop("target")))
    if live_topics:
        overrides.append(("stream.topics", live_topics))
    defaults = _get_setting_defaults(job)
    for name, value in overrides:
        if name not in defaults:
            raise ValueError(
                f"{job.__name__} has no setting {name}; it has: {', '.join(defaults) or 'none'}"
            )
        group, _, field = name.partition(".")
        settings[group] = (
            dataclasses.replace(settings[group], **{field: value}) if field else value
        )
    return settings


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one job and show the first rows of its result."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    job = JOBS[args.job]
    try:
        settings = parse_job_settings(job, args.set, args.topic)
    except ValueError as error:
        parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("reelrank").setLevel(logging.INFO)

    spark = spark or build_session(f"reelrank {args.job}", args.master)
    routes = json.loads(args.connectors.read_text()) if args.connectors else {}
    input_store, output_store = (
        Store(
            spark,
            root,
            args.format,
            {
                name: Connector(**route)
                for name, route in routes.get(section, {}).items()
            },
        )
        for section, root in (("data", args.data), ("out", args.out))
    )
    input_store = input_store.reading(**dict(item.split("=", 1) for item in args.read))
    if "out_dir" in inspect.signature(job).parameters:
        result_df = job(spark, input_store, output_store, **settings)
    else:
        report_df = job(spark, input_store, **settings)
        result_df = output_store.publish(
            Layout(args.job, report_df.schema.toDDL()), report_df
        )
    result_df.show(args.show, truncate=60)


def _parse_value(text: str) -> object:
    try:
        value = json.loads(text)
    except ValueError:
        return text
    return tuple(value) if isinstance(value, list) else value


def _get_setting_defaults(job: Job) -> dict[str, object]:
    """Map each job setting to its default value, flattening dataclass fields to `group.field`."""
    defaults = {}
    for name, default in (job.__kwdefaults__ or {}).items():
        if dataclasses.is_dataclass(default):
            defaults.update(
                {f"{name}.{field}": value for field, value in vars(default).items()}
            )
        else:
            defaults[name] = default
    return defaults


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--data", required=True, help="the folder of input tables")
    common.add_argument(
        "--out", required=True, help="the folder for output tables and checkpoints"
    )
    common.add_argument(
        "--format", default="parquet", help="the file format of the tables"
    )
    common.add_argument(
        "--connectors",
        type=Path,
        help="a JSON file that routes tables to external systems",
    )
    common.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change a setting",
    )
    common.add_argument(
        "--read",
        action="append",
        default=[],
        metavar="TABLE=OTHER",
        help="such as ratings=current_ratings",
    )
    common.add_argument(
        "--topic",
        action="append",
        default=[],
        metavar="NAME=ADDRESS",
        help=parse_topic.__doc__,
    )
    common.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    common.add_argument(
        "--show",
        type=int,
        default=20,
        metavar="ROWS",
        help="how many result rows to print",
    )

    parser = argparse.ArgumentParser(
        prog="reelrank", description="Rating analytics and recommendations on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        defaults = "".join(
            f"\n  {setting} = {value!r}"
            for setting, value in _get_setting_defaults(job).items()
        )
        subparsers.add_parser(
            name,
            parents=[common],
            help=description.partition("\n")[0],
            description=description,
            epilog=f"settings:{defaults}" if defaults else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
    return parser

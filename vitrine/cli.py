"""Command-line interface: ``python -m vitrine <command>``. Every job is a command, and its parameters are options."""

import argparse
import importlib
import inspect
import logging
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from vitrine import plans, streaming
from vitrine.kernels.block_colours import block_colour_histogram
from vitrine.kernels.edge_colours import edge_colour_histogram
from vitrine.kernels.picture_formats import FORMATS
from vitrine.plans.point_files import cluster_point_folder
from vitrine.plans.replay import picture_shown_at
from vitrine.plans.serving import cluster_picture
from vitrine.schemas import TABLE_SCHEMAS
from vitrine.session import build_session
from vitrine.sinks.store import Store
from vitrine.sources.files import PictureFolder, read_point_folder
from vitrine.sources.tables import Source, with_table_overrides
from vitrine.streaming.runner import Pace

logger = logging.getLogger("vitrine")

EXTRACTORS = {
    "block_colours": block_colour_histogram,
    "edge_colours": edge_colour_histogram,
}

# Options whose type cannot be inferred from the parameter's default.
SPECIAL_OPTIONS = {
    "extractor": {"choices": EXTRACTORS},
    "factors": {"type": float, "nargs": "+"},
    "files_per_batch": {"type": int},
    "formats": {"choices": FORMATS, "nargs": "+"},
    "keywords": {"nargs": "+"},
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs exported via ``__all__`` by the ``plans`` and ``streaming`` modules, keyed by name."""
    modules = (
        importlib.import_module(module_info.name)
        for package in (plans, streaming)
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        )
    )
    return {
        name: getattr(module, name)
        for module in modules
        for name in getattr(module, "__all__", ())
    }


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 0 on success, 1 on failure."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    try:
        options.run(
            SparkSession.getActiveSession() or build_session(options.master), options
        )
    except Exception:
        logger.exception("%s failed", options.command)
        return 1
    logger.info("%s succeeded", options.command)
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="vitrine", description=__doc__)
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        name: str, doc_source: Callable, handler: Callable
    ) -> argparse.ArgumentParser:
        doc = inspect.getdoc(doc_source)
        subparser = subparsers.add_parser(
            name, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        subparser.set_defaults(run=handler)
        return subparser

    for name, job in discover_jobs().items():
        subparser = add_command(name, job, partial(_run_job, job))
        _add_input_arguments(subparser)
        subparser.add_argument(
            "--out", help="the folder for the job's tables, checkpoints and result"
        )
        _add_job_arguments(subparser, job)

    subparser = add_command(
        "cluster_point_folder", cluster_point_folder, _run_point_folder
    )
    subparser.add_argument("name")
    subparser.add_argument("path")
    subparser.add_argument("--out", required=True)
    _add_job_arguments(subparser, cluster_point_folder)

    subparser = add_command("cluster_picture", _save_picture, _save_picture)
    subparser.add_argument("keyword")
    subparser.add_argument("index", type=int)
    subparser.add_argument("file", type=Path)
    subparser.add_argument(
        "--at",
        type=datetime.fromisoformat,
        help="an instant in the serving history of --store",
    )
    _add_input_arguments(subparser)

    add_command("compact", _compact, _compact).add_argument("store")
    add_command("expired", _list_expired, _list_expired).add_argument("store")
    return parser


def _add_input_arguments(parser: argparse.ArgumentParser) -> None:
    inputs = parser.add_argument_group(
        "inputs", "Each of these overrides the ones before it."
    )
    inputs.add_argument(
        "--data", help="a folder that holds each table as <name>.parquet"
    )
    inputs.add_argument(
        "--store", help="an output folder whose non-empty tables are read as inputs"
    )
    inputs.add_argument(
        "--table", nargs=2, action="append", default=[], metavar=("NAME", "PATH")
    )
    inputs.add_argument("--point-folder", help="text point files, read as point_lines")
    inputs.add_argument(
        "--centroid-folder", help="text centroid files, read as centroid_lines"
    )
    inputs.add_argument("--picture-folder", help="picture files, read as image_files")
    inputs.add_argument("--photo-folder", help="picture files, read as photo_files")


def _add_job_arguments(parser: argparse.ArgumentParser, job: Callable) -> None:
    for name, parameter in inspect.signature(job).parameters.items():
        flag = "--" + name.replace("_", "-")
        default = parameter.default
        if isinstance(default, Pace):
            parser.add_argument(
                "--files-per-batch",
                type=int,
                help="the most input files in a micro-batch",
            )
            parser.add_argument(
                "--follow",
                metavar="INTERVAL",
                help='keep running, e.g. every "30 seconds"',
            )
        elif name in SPECIAL_OPTIONS:
            parser.add_argument(flag, **SPECIAL_OPTIONS[name])
        elif isinstance(default, bool):
            parser.add_argument(flag, action="store_true")
        elif isinstance(default, (int, float)):
            parser.add_argument(flag, type=type(default), help=f"default: {default}")


def _build_source(spark: SparkSession, options: argparse.Namespace) -> Source:
    overrides = dict(options.table)
    text_folders = {
        "point_lines": options.point_folder,
        "centroid_lines": options.centroid_folder,
    }
    image_folders = {
        "image_files": options.picture_folder,
        "photo_files": options.photo_folder,
    }
    overrides |= {
        name: partial(read_point_folder, spark, path)
        for name, path in text_folders.items()
        if path
    }
    overrides |= {
        name: PictureFolder(spark, path) for name, path in image_folders.items() if path
    }
    if unknown_tables := overrides.keys() - TABLE_SCHEMAS.keys():
        raise ValueError(f"unknown tables: {', '.join(sorted(unknown_tables))}")
    source = (
        Store(spark, options.store).as_source(options.data)
        if options.store
        else options.data
    )
    return with_table_overrides(source or {}, **overrides)


def _get_job_parameters(job: Callable, options: argparse.Namespace) -> dict:
    parameters = inspect.signature(job).parameters
    kwargs = {
        name: value
        for name, value in vars(options).items()
        if name in parameters and value is not None
    }
    if "extractor" in kwargs:
        kwargs["extractor"] = EXTRACTORS[kwargs["extractor"]]
    if "out_dir" in parameters:
        kwargs["out_dir"] = options.out
    if "pace" in parameters:
        kwargs["pace"] = Pace(options.files_per_batch, options.follow)
    return kwargs


def _run_job(
    job: Callable[..., DataFrame], spark: SparkSession, options: argparse.Namespace
) -> None:
    result_df = job(
        spark, _build_source(spark, options), **_get_job_parameters(job, options)
    )
    if options.out:
        result_df = Store(spark, options.out).publish(
            f"results/{options.command}", result_df
        )
    result_df.show()


def _run_point_folder(spark: SparkSession, options: argparse.Namespace) -> None:
    cluster_point_folder(
        spark, **_get_job_parameters(cluster_point_folder, options)
    ).show(truncate=80)


def _save_picture(spark: SparkSession, options: argparse.Namespace) -> None:
    """Save the image served for a keyword and cluster index, now or as of a given time, to a new local file."""
    if options.at:
        content = picture_shown_at(
            spark, options.store, options.keyword, options.index, options.at
        )
    else:
        content = cluster_picture(
            spark, _build_source(spark, options), options.keyword, options.index
        )
    if content is None:
        raise LookupError(
            f"no picture for cluster {options.index} of {options.keyword!r}"
        )
    with options.file.open("xb") as file:
        file.write(content)


def _compact(spark: SparkSession, options: argparse.Namespace) -> None:
    """Compact the upserts in an output folder's keyed tables to speed up reads."""
    store = Store(spark, options.store)
    for table in (store.images, store.files, store.speed, store.assignments):
        table.compact()


def _list_expired(spark: SparkSession, options: argparse.Namespace) -> None:
    """Print the paths in an output folder that readers no longer need, one per line. Nothing is deleted."""
    for path in Store(spark, options.store).expired():
        print(path)

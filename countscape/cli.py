"""The `countscape` CLI: runs data lake jobs, or a single query against a snapshot."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from countscape import queries
from countscape.operators import clinical, landing
from countscape.operators.layout import SEARCHES, LayoutSettings
from countscape.operators.map_tiles import Tile
from countscape.operators.matrix import CountMatrix
from countscape.plans import bronze, download, incremental, layers, matrices, sample_map
from countscape.plans.lake import DEFAULT_DATABASE, Lake
from countscape.plans.runs import runs_of
from countscape.plans.withdrawals import withdraw
from countscape.session import build_session
from countscape.sources.browser_page import MAX_PAGE_ZOOM
from countscape.sources.files import compute_checksums, list_files
from countscape.sources.manifest import read_manifest
from countscape.sources.portal import Portal, TablePortal, UrlPortal
from countscape.streaming.landing import load_count_files, load_overlooked_files

log = logging.getLogger(__name__)

# A job takes the lake and the parsed arguments, and returns a report to print.
Job = Callable[[Lake, argparse.Namespace], DataFrame]


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("countscape").setLevel(logging.INFO)
    if options.command == "queries":
        for name, query in queries.by_name().items():
            print(f"{name}: {_get_docstring_summary(query)}")
        return

    spark = build_session()
    if options.command == "query":
        result = queries.by_name()[options.name](spark, options.snapshot)
    else:
        result = options.job(
            Lake(spark, options.base, options.database, options.delivery), options
        )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _download(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Download the manifest entries that have no landing folder yet."""
    manifest = read_manifest(lake.spark, lake.manifest)
    portal = _create_portal(lake.spark, options)
    return download.resume(manifest, portal, lake.landing).groupBy("action").count()


def _verify(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """List the manifest entries whose file is missing or fails size or checksum validation."""
    checksums = compute_checksums(list_files(lake.spark, lake.landing))
    return landing.verify_checksums(
        read_manifest(lake.spark, lake.manifest), checksums
    ).filter("status != 'ok'")


def _repair(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Re-download files in the manifest that are missing or fail size or checksum validation."""
    manifest = read_manifest(lake.spark, lake.manifest)
    portal = _create_portal(lake.spark, options)
    return download.repair(manifest, portal, lake.landing).groupBy("action").count()


def _bronze(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Load the landed count files and the carts into the four bronze tables."""
    return bronze.load_all(lake)


def _silver(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Build, compact and analyze the two silver tables."""
    return layers.describe_tables(layers.build_silver(lake, options.resume))


def _gold(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Join the silver tables into the gold table."""
    return layers.describe_tables([layers.build_gold(lake, options.resume)])


def _build(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Download the files in the manifest and build every layer, up to the gold table."""
    return layers.describe_tables(
        [layers.build_from_manifest(lake, _create_portal(lake.spark, options))]
    )


def _update(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Merge a new delivery into an existing lake, recomputing only the affected samples."""
    return incremental.apply_delivery(lake).groupBy("change").count()


def _watch(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Load count files into the bronze table as they land, each exactly once."""
    load_overlooked_files(lake)
    load_count_files(lake, options.every).awaitTermination()
    return _sort_by_version_desc(lake.table("bronze", "expression").history())


def _map(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Embed the gold samples in two dimensions; write the points, their tiles and a web page."""
    layout_params = options.n_neighbors, options.min_dist, options.n_components
    settings = LayoutSettings(*layout_params, seed=options.seed, search=options.search)
    points = sample_map.map_gold(lake, options.label, settings).read()
    sample_map.publish_tile_samples(lake, points, options.max_zoom)
    log.info("Open %s", sample_map.publish_browser_page(lake, points, options.label))
    return points


def _locate(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """List all samples in a map tile, or the tiles that contain a sample."""
    if options.tile:
        return sample_map.samples_of_tile(lake, *options.tile)
    return sample_map.tiles_of_sample(lake, options.sample)


def _enlarge(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Write a zoomed-in web page for one map tile to separate overlapping samples."""
    log.info("Open %s", sample_map.publish_tile_page(lake, Tile(*options.tile)))
    return sample_map.samples_of_tile(lake, *options.tile)


def _runs(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Show the parameters and results of every fitted map and model, newest first."""
    return runs_of(lake).orderBy("recorded_at", ascending=False)


def _withdraw(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Remove cases and their samples from the current bronze, silver and gold tables."""
    if options.cases:
        return withdraw(lake, lake.spark.read.text(options.cases).toDF("case_id"))
    return withdraw(
        lake, clinical.cases_on_hold(lake.table("bronze", "clinical").read())
    )


def _export(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Write each project's count matrix as tab-separated text."""
    matrix = CountMatrix.from_samples(lake.table("silver", "expression").read())
    projects = clinical.sample_projects(lake.table("bronze", "sample_sheet").read())
    log.info("Exported to %s", matrices.export_by_project(lake, matrix, projects))
    return matrices.summarize_export(lake)


def _compact(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Compact a table's small files into larger ones, as a new version."""
    lake.table(options.layer, options.table).compact()
    return _history(lake, options)


def _history(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Show a table's versions, newest first."""
    return _sort_by_version_desc(lake.table(options.layer, options.table).history())


def _sql(lake: Lake, options: argparse.Namespace) -> DataFrame:
    """Run Spark SQL over the lake's tables, such as clinical_bronze or expression_silver."""
    lake.register_tables()
    lake.spark.catalog.setCurrentDatabase(lake.database)
    return lake.spark.sql(options.statement)


def _sort_by_version_desc(history: DataFrame) -> DataFrame:
    return history.orderBy("version", ascending=False)


def _create_portal(spark: SparkSession, options: argparse.Namespace) -> Portal:
    if options.portal_table:
        return TablePortal(spark.read.parquet(options.portal_table))
    return UrlPortal(options.portal_url, options.connections)


def _get_docstring_summary(func: Callable) -> str:
    return inspect.getdoc(func).splitlines()[0]


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="countscape")
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, summary: str) -> argparse.ArgumentParser:
        command = subparsers.add_parser(name, help=summary, description=summary)
        command.add_argument(
            "--output", help="a new folder for the whole result, as Parquet"
        )
        return command

    def add_job(name: str, job: Job) -> argparse.ArgumentParser:
        command = add_command(name, _get_docstring_summary(job))
        command.add_argument("base", help="the folder or URI of the lake")
        command.add_argument(
            "--delivery", help="where the raw files lie, if not in the lake"
        )
        command.add_argument(
            "--database", default=DEFAULT_DATABASE, help="for the tables' names"
        )
        command.set_defaults(job=job)
        return command

    for name, job in [("build", _build), ("download", _download), ("repair", _repair)]:
        command = add_job(name, job)
        portal_group = command.add_mutually_exclusive_group(required=True)
        portal_group.add_argument(
            "--portal-url", help="a URL with {id}, and perhaps {filename}, to fill"
        )
        portal_group.add_argument(
            "--portal-table", help="a Parquet mirror of (id, filename, content)"
        )
        command.add_argument(
            "--connections", type=int, help="by default, one for each core"
        )

    for name, job in [("verify", _verify), ("bronze", _bronze), ("update", _update)]:
        add_job(name, job)
    for name, job in [("silver", _silver), ("gold", _gold)]:
        command = add_job(name, job)
        command.add_argument(
            "--resume", action="store_true", help="skip what is up to date"
        )

    command = add_job("watch", _watch)
    command.add_argument(
        "--every", help="keep running, with an interval such as '1 minute'"
    )

    command, defaults = add_job("map", _map), LayoutSettings()
    command.add_argument("--label", default="project_id", choices=clinical.GOLD_LABELS)
    command.add_argument("--n-neighbors", type=int, default=defaults.n_neighbors)
    command.add_argument("--min-dist", type=float, default=defaults.min_dist)
    command.add_argument("--n-components", type=int, default=defaults.n_components)
    command.add_argument("--seed", type=int, default=defaults.seed)
    command.add_argument("--search", default=defaults.search, choices=SEARCHES)
    command.add_argument(
        "--max-zoom", type=int, default=MAX_PAGE_ZOOM, help="deepest one stored"
    )

    target_group = add_job("locate", _locate).add_mutually_exclusive_group(
        required=True
    )
    target_group.add_argument("--tile", nargs=3, type=int, metavar=("ZOOM", "X", "Y"))
    target_group.add_argument("--sample", help="the id of a sample")

    command = add_job("enlarge", _enlarge)
    command.add_argument(
        "--tile", nargs=3, type=int, metavar=("ZOOM", "X", "Y"), required=True
    )

    command = add_job("withdraw", _withdraw)
    command.add_argument(
        "--cases", help="a text file of case ids; by default, the cases on hold"
    )

    add_job("runs", _runs)
    add_job("export", _export)
    for name, job in [("compact", _compact), ("history", _history)]:
        command = add_job(name, job)
        command.add_argument("layer", help="such as silver")
        command.add_argument("table", help="such as expression")
    add_job("sql", _sql).add_argument("statement")

    subparsers.add_parser("queries", help="List the queries.")
    command = add_command("query", "Run one query over a snapshot.")
    command.add_argument("name", choices=queries.by_name(), metavar="name")
    command.add_argument("snapshot", help="the folder of the snapshot's Parquet tables")
    return parser

"""CLI: ``python -m funnelhouse list``, ``run JOB --data DIR``, and ``silver`` or ``gold`` to rebuild one layer."""

import argparse
import logging
from collections.abc import Sequence

from funnelhouse.functions.parsing import DATE_FORMATS, DAY_FIRST
from funnelhouse.jobs import JOBS, JOBS_BY_AREA, parse_options, writes_tables
from funnelhouse.plans.gold.dimensions import DIMENSIONS
from funnelhouse.plans.gold.from_silver import build_dimension, build_gold
from funnelhouse.plans.silver.from_bronze import build_silver
from funnelhouse.session import build_session
from funnelhouse.sources.tables import read_table

_DIMENSIONS = {dimension.name: dimension for dimension in DIMENSIONS}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="funnelhouse", description="CRM lead exports to a star schema, on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")
    run = subparsers.add_parser(
        "run", help="run one job and show the start of its result"
    )
    run.add_argument("job", choices=JOBS, metavar="JOB")
    run.add_argument("--data", required=True, help="folder of the raw tables")
    run.add_argument(
        "--out",
        help="folder for the tables that the job stores; required for jobs that store any",
    )
    run.add_argument(
        "--result",
        help="also write the job's whole result there as Parquet; it must not exist yet",
    )
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change one of the job's options",
    )
    silver = subparsers.add_parser(
        "silver", help="rebuild silver from the stored bronze extracts"
    )
    silver.add_argument(
        "--data", required=True, help="folder of the table export_sources"
    )
    silver.add_argument(
        "--bronze", required=True, help="folder that bronze_refresh wrote to"
    )
    silver.add_argument("--out", required=True, help="folder of the silver layer")
    silver.add_argument(
        "--date-formats", nargs="+", choices=DATE_FORMATS, default=DAY_FIRST
    )
    gold = subparsers.add_parser(
        "gold", help="rebuild the conformed star from stored silver"
    )
    gold.add_argument("--silver", required=True, help="folder of the silver layer")
    gold.add_argument("--out", required=True, help="folder of the gold layer")
    gold.add_argument(
        "--dimension", choices=_DIMENSIONS, help="rebuild only this dimension"
    )
    for subparser in (run, silver, gold):
        subparser.add_argument(
            "--master", help="Spark master, unless spark-submit sets it"
        )
    return parser


def _build_layer(args: argparse.Namespace) -> None:
    spark = build_session(args.master)
    if args.command == "silver":
        sources = read_table(spark, args.data, "export_sources")
        build_silver(sources, args.bronze, args.out, args.date_formats).show()
    elif args.dimension:
        build_dimension(
            spark, args.silver, args.out, _DIMENSIONS[args.dimension]
        ).show()
    else:
        build_gold(spark, args.silver, args.out).fact.show()


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. The process exits with an error if a job fails."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for area, jobs in JOBS_BY_AREA.items():
            print(area)
            for job in jobs:
                print(f"  {job.__name__:30}{job.__doc__.splitlines()[0]}")
        return

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("funnelhouse").setLevel(logging.INFO)
    if args.command != "run":
        _build_layer(args)
        return

    job = JOBS[args.job]
    if writes_tables(job) != bool(args.out):
        parser.error(
            f"{args.job} {'needs' if writes_tables(job) else 'stores no tables and takes no'} --out"
        )
    try:
        job_options = parse_options(job, args.set)
    except ValueError as error:
        parser.error(str(error))

    dirs = [args.data, args.out] if args.out else [args.data]
    result = job(build_session(args.master), *dirs, **job_options)
    if args.result:
        result.write.parquet(args.result)
        result = result.sparkSession.read.parquet(args.result)
    result.show()


if __name__ == "__main__":
    main()

"""Run a corpus operator on a data directory, or derive records from WARC files."""

import argparse
from collections.abc import Sequence

from logweir import catalog, session
from logweir.llm import jobs, warc

JOBS = (
    jobs.nearest_neighbours,
    jobs.document_secrets,
    jobs.document_licenses,
    jobs.repeated_passages,
    jobs.packed_pieces,
    jobs.document_languages,
    jobs.near_duplicate_groups,
    jobs.quality_scores,
    jobs.benchmark_overlap,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run a CLI command. The output path must not already exist."""
    args = _build_parser().parse_args(argv)
    spark = session.start(config={"spark.ui.enabled": "false"})
    if args.job in JOBS:
        args.job(spark, args.input).write.parquet(args.output)
    else:
        args.job(warc.read(spark, args.input), args.output).groupBy(
            "kind"
        ).count().show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m logweir.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job in (*JOBS, jobs.archive_derivatives):
        subparser = subparsers.add_parser(
            job.__name__, help=catalog.get_job_description(job)
        )
        subparser.add_argument(
            "input", help="a folder of tables" if job in JOBS else "WARC files"
        )
        subparser.add_argument("output", help="the folder to write")
        subparser.set_defaults(job=job)
    return parser


if __name__ == "__main__":
    main()

"""Command-line interface for the corpus operators: ``python -m wreckon.llm JOB DATA_DIR STORE``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from wreckon.llm import queries
from wreckon.runtime import build_session
from wreckon.sources.store import ResultStore

JOBS = (
    queries.html_main_text,
    queries.language_id,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.pii_pseudonyms,
    queries.exact_dedup,
    queries.simhash_near_dedup,
    queries.approximate_neighbors,
    queries.source_mixture,
    queries.bpe_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job and publish its result as a table named after the job."""
    parser = argparse.ArgumentParser(
        prog="wreckon.llm", description="Prepare a text corpus for training."
    )
    subcommands = parser.add_subparsers(dest="name", required=True, metavar="job")
    for job in JOBS:
        subcommand = subcommands.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subcommand.set_defaults(job=job)
        subcommand.add_argument("data_dir", help="a folder of Parquet tables")
        subcommand.add_argument("store", help="the output folder")
    args = parser.parse_args(argv)
    spark = build_session(f"wreckon {args.name}")
    with ResultStore(spark, args.store).run() as run:
        run.write(args.name, args.job(spark, args.data_dir))


if __name__ == "__main__":
    main()

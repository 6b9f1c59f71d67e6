"""Command-line interface for corpus reports: ``python -m tallyhouse.llm JOB --source FOLDER``."""

import argparse
from collections.abc import Sequence

from tallyhouse import cli
from tallyhouse.llm import jobs

JOBS = (
    jobs.language_predictions,
    jobs.quality_verdicts,
    jobs.near_duplicate_groups,
    jobs.secret_findings,
    jobs.text_probabilities,
    jobs.url_verdicts,
    jobs.encoding_round_trip,
    jobs.token_file_index,
    jobs.packing_plan,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser("tallyhouse.llm")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        cli.add_command(subparsers, job)
    cli.run(**vars(parser.parse_args(argv)))


if __name__ == "__main__":
    main()

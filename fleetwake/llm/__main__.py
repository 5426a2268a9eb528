"""Run a corpus job: ``python -m fleetwake.llm JOB --data FOLDER [--output FOLDER]``."""

import argparse
import inspect
from collections.abc import Sequence

from fleetwake.llm import queries
from fleetwake.session import build_session

JOBS = (
    queries.pseudonymised_documents,
    queries.document_languages,
    queries.document_quality,
    queries.exact_duplicate_groups,
    queries.near_duplicate_groups,
    queries.source_mixture,
    queries.packed_sequences,
    queries.archived_pages,
    queries.nearest_embeddings,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected job."""
    parser = argparse.ArgumentParser(
        "fleetwake.llm", description="Prepare training text on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        subparser = subparsers.add_parser(job.__name__, help=inspect.getdoc(job))
        subparser.add_argument(
            "--data", required=True, help="the folder that holds the tables"
        )
        subparser.add_argument(
            "--output", help="a new folder for the result, as Parquet"
        )
        subparser.set_defaults(job=job)
    options = parser.parse_args(argv)
    result = options.job(build_session(), options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


if __name__ == "__main__":
    main()

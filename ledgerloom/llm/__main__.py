"""CLI for the corpus jobs: ``python -m ledgerloom.llm <job> --source FOLDER``."""

import argparse
import inspect
from collections.abc import Sequence

from ledgerloom.llm import jobs
from ledgerloom.session import create_session

JOBS = (
    jobs.page_texts,
    jobs.toxicity_scores,
    jobs.quality_scores,
    jobs.license_labels,
    jobs.exact_duplicates,
    jobs.near_duplicates,
    jobs.embedding_neighbours,
    jobs.source_mix,
    jobs.token_digests,
    jobs.shard_manifest,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and show its result or write it to Parquet."""
    parser = argparse.ArgumentParser(
        "ledgerloom.llm", description="Corpus jobs on Spark."
    )
    commands = parser.add_subparsers(required=True, metavar="job")
    for job in JOBS:
        command = commands.add_parser(
            job.__name__, help=_get_doc_summary(job).replace("%", "%%")
        )
        command.set_defaults(job=job)
        command.add_argument(
            "--source", required=True, help="folder of the corpus's tables"
        )
        command.add_argument(
            "--output", help="new folder to save the rows in, as Parquet"
        )
        if "target" in inspect.signature(job).parameters:
            command.add_argument(
                "--target", help="new folder for the files that the job writes"
            )
    options = vars(parser.parse_args(argv))
    job = options.pop("job")
    output_path = options.pop("output")
    result_df = job(create_session(), **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show(truncate=40)


def _get_doc_summary(job) -> str:
    return inspect.getdoc(job).splitlines()[0]


if __name__ == "__main__":
    main()

"""Command-line interface: `python -m statmirror.llm JOB DATA_DIR OUTPUT`."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from statmirror.llm import jobs
from statmirror.session import build_session
from statmirror.sources.reports import publish
from statmirror.sources.workspace import scratch_scope

JOBS = {
    job.__name__: job
    for job in (
        jobs.benchmark_contamination,
        jobs.embedding_groups,
        jobs.formatted_conversations,
        jobs.language_model_scores,
        jobs.packed_pieces,
        jobs.packed_sequences,
        jobs.pseudonymised_documents,
        jobs.secret_findings,
        jobs.simhash_groups,
        jobs.token_trees,
        jobs.toxicity_scores,
    )
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a job on a directory of input tables and publish the result under the job's name."""
    parser = argparse.ArgumentParser(prog="statmirror.llm")
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit, or local"
    )
    parser.add_argument("job", choices=JOBS)
    parser.add_argument("data_dir", help="folder of input tables")
    parser.add_argument("output", help="folder for the result")
    args = parser.parse_args(argv)
    spark = build_session(args.master)
    with scratch_scope(spark):
        publish(JOBS[args.job](spark, args.data_dir), args.output, args.job).show(
            truncate=60
        )


if __name__ == "__main__":
    main()

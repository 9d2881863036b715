"""Command-line interface for corpus jobs: ``python -m offerloom.llm JOB --data FOLDER``."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from offerloom.llm import jobs
from offerloom.session import build_session

JOBS = (
    jobs.archive_pages,
    jobs.count_document_tokens,
    jobs.extract_page_texts,
    jobs.find_benchmark_leaks,
    jobs.fingerprint_documents,
    jobs.group_similar_documents,
    jobs.judge_page_urls,
    jobs.pack_documents,
    jobs.report_personal_data,
    jobs.score_document_toxicity,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv[1:]``) and run the selected job."""
    jobs_by_name = {job.__name__: job for job in JOBS}
    parser = argparse.ArgumentParser(prog="python -m offerloom.llm")
    parser.add_argument("job", choices=jobs_by_name, metavar="JOB", help="%(choices)s")
    parser.add_argument("--data", required=True, help="the corpus folder")
    parser.add_argument(
        "--output", help="new folder for the whole result; else a preview"
    )
    arguments = parser.parse_args(argv)
    result_df = jobs_by_name[arguments.job](build_session(), arguments.data)
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(truncate=60)


if __name__ == "__main__":
    main()

"""Command-line interface for the corpus jobs: ``python -m touchline.llm --help``."""

import argparse
from collections.abc import Sequence

from touchline.llm.decontamination import benchmark_contamination
from touchline.llm.language_id import document_languages
from touchline.llm.line_dedup import deduplicated_lines
from touchline.llm.packing import packed_documents
from touchline.llm.quality import document_quality
from touchline.llm.secret_scan import secret_findings
from touchline.llm.simhash import near_duplicate_groups
from touchline.llm.substring_dedup import repeated_passages
from touchline.schemas import MissingTable
from touchline.session import build_session

JOBS = {
    "contamination": benchmark_contamination,
    "secrets": secret_findings,
    "packing": packed_documents,
    "passages": repeated_passages,
    "quality": document_quality,
    "near-duplicates": near_duplicate_groups,
    "languages": document_languages,
    "lines": deduplicated_lines,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job on a directory of tables."""
    parser = argparse.ArgumentParser(
        prog="touchline.llm", description="Prepare text corpora for language models."
    )
    parser.add_argument(
        "--master",
        help="Spark master; by default the one that Spark is configured with",
    )
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(
            name, help=job.__doc__.splitlines()[0].replace("``", "")
        )
        subparser.add_argument(
            "--data",
            required=True,
            help="folder of <table>.parquet, or catalog:<database>",
        )
        subparser.add_argument(
            "--save",
            help="write the result to this new Parquet folder instead of showing its start",
        )
    args = parser.parse_args(argv)
    try:
        result_df = JOBS[args.job](build_session(args.master), args.data)
    except MissingTable as error:
        raise SystemExit(f"touchline.llm: {error}") from error
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(truncate=40)


if __name__ == "__main__":
    main()

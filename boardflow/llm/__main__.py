"""Run a corpus job on a dataset folder and write its result as Parquet."""

from __future__ import annotations

from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from boardflow.llm.decontamination import benchmark_contamination
from boardflow.llm.html_extraction import page_main_text
from boardflow.llm.language import document_languages
from boardflow.llm.licenses import license_labels
from boardflow.llm.near_duplicates import near_duplicate_groups
from boardflow.llm.quality_classifier import quality_scores
from boardflow.llm.quality_rules import quality_verdicts
from boardflow.llm.repeated_passages import repeated_passage_removal
from boardflow.llm.tokenization import token_round_trip
from boardflow.llm.warc import archived_pages
from boardflow.session import build_session

JOBS = (
    archived_pages,
    page_main_text,
    document_languages,
    quality_verdicts,
    quality_scores,
    license_labels,
    near_duplicate_groups,
    repeated_passage_removal,
    benchmark_contamination,
    token_round_trip,
)


def main(argv: Sequence[str] | None = None) -> None:
    jobs = {job.__name__: job for job in JOBS}
    epilog = "\n".join(
        f"{name}\n    {job.__doc__.splitlines()[0]}" for name, job in jobs.items()
    )
    parser = ArgumentParser(
        "boardflow.llm",
        None,
        __doc__,
        epilog,
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument("job", choices=jobs, metavar="job")
    parser.add_argument("data_dir", help="a dataset folder")
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args(argv)
    jobs[args.job](build_session("boardflow-llm"), args.data_dir).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()

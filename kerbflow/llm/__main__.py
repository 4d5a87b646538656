"""Write a report on a corpus folder as Parquet: python -m kerbflow.llm REPORT DATA_DIR OUT."""

import argparse
from collections.abc import Sequence

from kerbflow.llm import queries
from kerbflow.session import build_session

REPORTS = (
    queries.benchmark_contamination,
    queries.document_languages,
    queries.license_notices,
    queries.deduplicated_lines,
    queries.toxicity_scores,
    queries.simhash_components,
    queries.quality_verdicts,
    queries.quality_scores,
    queries.bpe_round_trip,
    queries.token_counts,
)


def main(argv: Sequence[str] | None = None) -> None:
    reports = {report.__name__: report for report in REPORTS}
    parser = argparse.ArgumentParser(prog="python -m kerbflow.llm", description=__doc__)
    parser.add_argument("report", choices=reports)
    parser.add_argument(
        "data_dir", help="holds documents.parquet, and labels or benchmark"
    )
    parser.add_argument("out", help="a folder that does not exist yet")
    args = parser.parse_args(argv)
    reports[args.report](build_session(args.report), args.data_dir).write.parquet(
        args.out
    )


if __name__ == "__main__":
    main()

"""CLI for the corpus operators: ``python -m tablecare.llm <step> --input FOLDER --output FOLDER``."""

from __future__ import annotations

import argparse
import sys
from collections.abc import Sequence
from functools import partial

from tablecare.errors import TablecareError
from tablecare.llm import queries
from tablecare.session import build_session
from tablecare.sources.stored import OutputFolder

STEPS = {
    step.__name__: step
    for step in (
        queries.token_counts,
        queries.benchmark_leaks,
        queries.repeated_passages,
        queries.token_files,
        queries.languages,
        queries.toxicity_scores,
        queries.url_verdicts,
        queries.near_duplicate_groups,
        queries.line_quality,
        queries.mixing_rates,
    )
}


def main(argv: Sequence[str] | None = None) -> int:
    """Run one step and write its result to the output folder under the step's name. Return 1 on ``TablecareError``."""
    parser = argparse.ArgumentParser(
        prog="tablecare.llm", description="Run one operator over the corpus tables."
    )
    parser.add_argument("step", choices=STEPS)
    parser.add_argument(
        "--input", required=True, help="the folder of the corpus tables"
    )
    parser.add_argument("--output", required=True, help="the folder to write to")
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit has set one"
    )
    args = parser.parse_args(argv)

    spark = build_session(args.master)
    step = STEPS[args.step]
    if step is queries.token_files:
        step = partial(step, output_dir=args.output)
    try:
        OutputFolder(spark, args.output)[args.step].replace(step(spark, args.input))
    except TablecareError as error:
        print(f"tablecare.llm {args.step}: {error}", file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    sys.exit(main())

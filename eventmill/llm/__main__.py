"""Run one corpus operator over a folder of tables."""

import argparse

from eventmill.folders import scratch_scope
from eventmill.llm import plans
from eventmill.session import build_session

PLANS = (
    plans.quality_scores,
    plans.license_findings,
    plans.common_line_removal,
    plans.simhash_groups,
    plans.embedding_duplicates,
    plans.nearest_vectors,
    plans.source_mixture,
    plans.stratified_shards,
    plans.unigram_token_counts,
    plans.byte_bpe_round_trip,
)


def main(argv: list[str] | None = None) -> None:
    """Run a plan and write its result to ``--output`` if given, otherwise show its first rows."""
    parser = argparse.ArgumentParser(
        prog="python -m eventmill.llm", description=__doc__
    )
    subparsers = parser.add_subparsers(required=True, metavar="PLAN")
    for plan in PLANS:
        subparser = subparsers.add_parser(
            plan.__name__, help=plan.__doc__, description=plan.__doc__
        )
        subparser.add_argument(
            "--data-dir", required=True, help="folder of the corpus tables"
        )
        subparser.add_argument("--output", help="new folder for the result as Parquet")
        subparser.set_defaults(plan=plan)
    args = parser.parse_args(argv)
    spark = build_session()
    with scratch_scope(spark):
        result = args.plan(spark, args.data_dir)
        if args.output:
            result.write.parquet(args.output)
        else:
            result.show(truncate=40)


if __name__ == "__main__":
    main()

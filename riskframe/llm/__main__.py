"""``python -m riskframe.llm JOB INPUT OUTPUT``: run a corpus job and write its result to a new Parquet directory."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskframe.llm import queries
from riskframe.llm.warc import read_warc
from riskframe.session import build_session


def _build_sequences(spark: SparkSession, documents_path: str) -> DataFrame:
    """Build packed token id sequences from a Parquet table of documents."""
    return queries.training_sequences(spark.read.parquet(documents_path))


JOBS = {
    "quality": queries.quality_sample,
    "toxicity": queries.toxicity_scores,
    "urls": queries.url_verdicts,
    "exact-dedup": queries.exact_duplicate_documents,
    "simhash-dedup": queries.near_duplicate_documents,
    "embedding-dedup": queries.near_duplicate_embeddings,
    "mix": queries.source_mix,
    "pack": queries.packed_sequences,
    "sequences": _build_sequences,
    "balanced-pack": queries.balanced_layout,
    "balanced-sequences": queries.balanced_sequences,
    "audit-filters": queries.filter_interactions,
    "filter-order-costs": queries.filter_order_costs,
    "repair-conversations": queries.repaired_conversations,
    "repaired-turns": queries.repaired_conversation_turns,
    "shard": queries.shuffled_shards,
    "read-warc": read_warc,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse command-line arguments and run the selected job."""
    parser = argparse.ArgumentParser(
        "riskframe.llm", description="Prepare a text corpus for model training."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="job")
    for name, job in JOBS.items():
        subparser = subparsers.add_parser(name, help=job.__doc__.splitlines()[0])
        subparser.add_argument("input", help="the folder that the job reads")
        subparser.add_argument("output", help="new folder for the result")
    args = parser.parse_args(argv)
    JOBS[args.job](
        SparkSession.getActiveSession() or build_session(), args.input
    ).write.parquet(args.output)


if __name__ == "__main__":
    main()

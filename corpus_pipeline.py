"""Build packed training sequences: quality filtering, exact and near deduplication, source mixing, packing.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory. All but the last return
rows of ``docs`` with every column preserved, including extra ones. All stages accept an empty DataFrame.

No stage truncates text. Documents are identified by all of their columns, so null or duplicate ids do not cause one
document's result to be applied to another. Ties between rows with the same id are broken by a row hash.

Usage: ``python corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER``. This also writes the sequences' token ids.
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnull, struct, to_json, xxhash64

from riskframe.functions.sqltext import ident
from riskframe.llm.exact_dedup import exact_duplicates
from riskframe.llm.frames import apply_verdicts
from riskframe.llm.mixing import mix_sources
from riskframe.llm.quality import resampled_rows
from riskframe.llm.queries import (
    MIX_SETTINGS,
    SIMHASH_SETTINGS,
    packing_layout,
    fit_quality_sampling,
    training_sequences,
)
from riskframe.llm.simhash import simhash_components
from riskframe.session import build_session, spread
from riskframe.sources.storage import new_scratch_path
from riskframe.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter by importance resampling, dropping null and blank texts. Duplicates are kept or dropped together."""
    docs = spread(docs)
    return resampled_rows(
        docs, *fit_quality_sampling(docs, read_table(spark, sf_dir, "labels"))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null text is treated as empty."""
    keyed_df = _with_sort_key(docs)
    return apply_verdicts(
        keyed_df,
        exact_duplicates(keyed_df, id_column="key").selectExpr(
            "key", "int(kept) AS times"
        ),
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the smallest id (nulls first) per SimHash cluster. Texts without words form one cluster."""
    keyed_df = _with_sort_key(docs)
    components_df = simhash_components(
        spread(keyed_df), id_column="key", **SIMHASH_SETTINGS
    )
    return apply_verdicts(
        keyed_df,
        components_df.selectExpr("key", "int(key = component_id) AS times"),
        at_most=1,
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample by source weight, emitting each row at most twice with its original id. Drop texts without words."""
    keyed_df = _with_sort_key(docs)
    return apply_verdicts(
        keyed_df, mix_sources(spread(keyed_df), id_column="key", **MIX_SETTINGS)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack every row, treating null text as empty. Duplicate documents yield interchangeable chunks."""
    return packing_layout(spread(docs))


STAGES = [
    ("quality", keep_good_documents),
    ("exact_dedup", drop_exact_copies),
    ("simhash_dedup", drop_near_copies),
    ("mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    with_token_ids: bool = False,
) -> DataFrame:
    """Run all stages on ``documents``. Each stage's output is written to a new subdirectory of ``output_dir`` (shared
    scratch space by default) and read back as the next stage's input.

    Returns the packing layout, i.e. each chunk's position. ``with_token_ids`` also writes the training ``sequences``.
    """
    base_dir = output_dir or new_scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    if with_token_ids:
        training_sequences(
            spread(spark.read.parquet(f"{base_dir}/mixing"))
        ).write.parquet(f"{base_dir}/sequences")
    return docs


def _with_sort_key(docs: DataFrame) -> DataFrame:
    """Select a non-null ``key`` that sorts by id, ``text``, ``source`` and the full record as a ``row`` struct."""
    metadata_json = to_json(
        struct(*(ident(name) for name in docs.columns if name != "text"))
    )
    key = struct("doc_id", xxhash64("text", isnull("text"), metadata_json))
    # Make the fields nullable, as after a Parquet round trip. Casting in the join would cause an extra shuffle.
    key = key.cast(f"struct<doc_id: {dict(docs.dtypes)['doc_id']}, content: bigint>")
    return docs.select(key.alias("key"), "text", "source", struct("*").alias("row"))


if __name__ == "__main__":
    run(build_session(), *sys.argv[1:], with_token_ids=True)

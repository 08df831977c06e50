"""Predefined corpus processing jobs and their settings. Each job takes ``(spark, data_dir)``.

The data directory contains ``documents`` (doc_id, text, source), ``labels`` (doc_id, quality, toxic), ``embeddings``
(vec_id, embedding), ``pages`` (page_id, url, html) and ``conversations`` (conv_id, turn, role, text).
"""

from __future__ import annotations

from itertools import cycle

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, format_string, lit, octet_length

from riskframe.llm.balanced_packing import pack_balanced
from riskframe.llm.conversations import repair_conversations, repaired_turns
from riskframe.llm.embedding_dedup import embedding_components
from riskframe.llm.exact_dedup import exact_duplicates
from riskframe.llm.filter_audit import (
    REPEATED_TEXT,
    audit_orders,
    failure_masks,
    order_costs,
)
from riskframe.llm.frames import null_to_empty
from riskframe.llm.mixing import mix_sources
from riskframe.llm.packing import assemble_sequences, pack_best_fit
from riskframe.llm.quality import (
    fit_log_ratios,
    importance_resample,
    profile_distinct_texts,
)
from riskframe.llm.sharding import shuffle_into_shards
from riskframe.llm.simhash import simhash_components
from riskframe.llm.tokens import token_pieces, tokenizer_path
from riskframe.llm.toxicity import fit_toxicity, score_toxicity
from riskframe.llm.url_filter import (
    ALLOW,
    BLOCK,
    Rule,
    filter_urls,
    fit_url_model,
    seed_url_labels,
)
from riskframe.llm.warc import parse_page_id, read_warc, write_warc
from riskframe.session import spread
from riskframe.sources.storage import exists, new_scratch_path
from riskframe.sources.tables import read_table, table_path

SIMHASH_SETTINGS = {"shingle_words": 4, "max_distance": 4}
MIX_SETTINGS = {
    "weights": lambda sources: dict(zip(sources, cycle([3, 1, 2]))),
    "budget": 1.5,
    "max_repeats": 2,
}
TOKENIZER_FILE = "byte_bpe_50k.json"
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2
BALANCED_TOKENIZER_FILE = "word_bpe_49k.json"
BALANCED_SEQUENCE_TOKENS = 2048
BALANCED_END_OF_DOCUMENT = 1
# Failure conditions: too short (A), repetitive (B), too much uppercase (C), contains markup (D), duplicate (E).
AUDITED_FILTERS = {
    "A": "size(words) < 50",
    "B": "100L * size(array_distinct(words)) < 65L * size(words)",
    "C": "100L * regexp_count(text, '[A-Z]') > 5L * length(text)",
    "D": "text RLIKE '[#$%&*|]'",
    "E": REPEATED_TEXT,
}
AUDITED_LOSSES = {"good_lost": "quality = 1", "toxic_lost": "toxic = 1"}
URL_RULES = (
    Rule(ALLOW, "org", "/"),
    Rule(BLOCK, "example.org", "/es/"),
    Rule(BLOCK, "example.org", "/en/1"),
    Rule(ALLOW, "com", "/fr/"),
    Rule(BLOCK, "com", "/de/"),
)


def near_duplicate_embeddings(
    spark: SparkSession, data_dir: str, threshold: float = 0.95
) -> DataFrame:
    """Return each vector's near-duplicate count and group. The smallest id in each group is kept."""
    return embedding_components(read_table(spark, data_dir, "embeddings"), threshold)


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring ASCII case. The largest id in each group is kept."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenise the documents and return the position of each piece in the training sequences."""
    return packing_layout(
        spread(read_table(spark, data_dir, "documents")), tokenizer_dir
    )


def packing_layout(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return one row per token piece with its sequence, its offset and the CRC-32 of its token ids."""
    pieces = _build_token_pieces(docs, tokenizer_dir).withColumn(
        "ids_crc32", crc32("ids")
    )
    return pack_best_fit(pieces.drop("ids"), SEQUENCE_TOKENS)


def training_sequences(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return packed training sequences with their token ids and piece start offsets."""
    return assemble_sequences(
        pack_best_fit(_build_token_pieces(docs, tokenizer_dir), SEQUENCE_TOKENS)
    )


def _build_token_pieces(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    return token_pieces(
        docs,
        tokenizer_path(TOKENIZER_FILE, tokenizer_dir),
        SEQUENCE_TOKENS,
        END_OF_DOCUMENT,
    )


def balanced_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each piece's position in the unpadded, cost-balanced sequences and the CRC-32 of its token ids."""
    pieces = _balanced_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def balanced_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return cost-balanced sequences with their token ids and piece start offsets."""
    return assemble_sequences(
        _balanced_pieces(read_table(spark, data_dir, "documents"), tokenizer_dir)
    )


def _balanced_pieces(docs: DataFrame, tokenizer_dir: str | None) -> DataFrame:
    tokenizer_file = tokenizer_path(BALANCED_TOKENIZER_FILE, tokenizer_dir)
    return pack_balanced(
        docs,
        tokenizer_file,
        BALANCED_SEQUENCE_TOKENS,
        BALANCED_END_OF_DOCUMENT,
        split_tail=True,
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents each filter removes per source, for every ordering of ``AUDITED_FILTERS``."""
    masks = failure_masks(
        spread(read_table(spark, data_dir, "documents")), list(AUDITED_FILTERS.values())
    )
    return audit_orders(
        masks,
        list(AUDITED_FILTERS),
        read_table(spark, data_dir, "labels"),
        AUDITED_LOSSES,
    )


def filter_order_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the filter evaluations needed per source, for every ordering of ``AUDITED_FILTERS``."""
    return order_costs(filter_interactions(spark, data_dir))


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each conversation's messages after a minimum-cost role repair, with its faults and applied edits."""
    return repair_conversations(read_table(spark, data_dir, "conversations"))


def repaired_conversation_turns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the repaired conversations in the ``conversations`` schema, with turns renumbered."""
    return repaired_turns(repaired_conversations(spark, data_dir))


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight relative to those labelled good, and whether it is sampled."""
    docs = spread(read_table(spark, data_dir, "documents"))
    return importance_resample(
        docs, *fit_quality_sampling(docs, read_table(spark, data_dir, "labels"))
    )


def fit_quality_sampling(
    docs: DataFrame, labels: DataFrame
) -> tuple[np.ndarray, float, DataFrame]:
    """Return the log ratios, sample fraction and distinct-text profile for resampling towards documents labelled good.

    The fraction is the proportion of labelled original documents that are good, or 1 if none are labelled.
    """
    profile = profile_distinct_texts(docs, labels.where("quality = 1"))
    labelled = labels.join(
        profile.where("is_original").selectExpr("id AS doc_id").hint("merge"),
        "doc_id",
        "left_semi",
    )
    sample_fraction = labelled.selectExpr(
        "coalesce(avg(int(quality = 1)), 1D)"
    ).first()[0]
    return fit_log_ratios(docs, profile), sample_fraction, profile


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word allocation in a mix 1.5 times the corpus size, with at most two repeats each."""
    return mix_sources(spread(read_table(spark, data_dir, "documents")), **MIX_SETTINGS)


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash fingerprint and near-duplicate group."""
    components = simhash_components(
        spread(read_table(spark, data_dir, "documents")), **SIMHASH_SETTINGS
    )
    return components.withColumn("fingerprint", format_string("%016x", "fingerprint"))


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Score each document for toxicity. Labels for a third of the ids are held out to measure accuracy."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_toxicity(
        docs, read_table(spark, data_dir, "labels").where(~_is_held_out())
    )
    predicted = (col("score") >= threshold).cast("int").alias("predicted")
    return score_toxicity(spread(docs), model).select(
        "doc_id", _is_held_out().alias("held_out"), "score", predicted
    )


def _is_held_out() -> Column:
    return crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives on shared storage, read them back and return the record metadata."""
    warc_dir = new_scratch_path(spark, "warc")
    write_warc(read_table(spark, data_dir, "pages"), warc_dir, min_revisit_bytes=0)
    return read_warc(spark, warc_dir).select(
        parse_page_id("record_id").cast("bigint").alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        parse_page_id("refers_to").cast("bigint").alias("refers_to"),
    )


def url_verdicts(
    spark: SparkSession, data_dir: str, labelled_urls: DataFrame | None = None
) -> DataFrame:
    """Allow or block each page's URL using ``URL_RULES``, falling back to a model trained on ``labelled_urls``.

    ``labelled_urls`` (url, blocked) defaults to the ``url_labels`` table if it exists, otherwise ``seed_url_labels``.
    """
    if labelled_urls is None:
        has_url_labels = exists(spark, table_path(data_dir, "url_labels"))
        labelled_urls = (
            read_table(spark, data_dir, "url_labels")
            if has_url_labels
            else seed_url_labels(spark)
        )
    return filter_urls(
        read_table(spark, data_dir, "pages"), fit_url_model(labelled_urls), URL_RULES
    )


def shuffled_shards(spark: SparkSession, data_dir: str, shards: int = 24) -> DataFrame:
    """Shuffle documents uniformly into equal-sized shards and return each one's position and text checksum.

    ``size`` is the text length in bytes plus 8 for the id. Shards are balanced by row count (recorded in ``law``).
    Changing the shard count reshuffles every row, so ``grown_shard`` is always null.
    """
    sharded = shuffle_into_shards(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), shards
    )
    text_bytes = null_to_empty("text").cast("binary")
    return sharded.select(
        "doc_id",
        (octet_length(text_bytes).cast("bigint") + 8).alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )

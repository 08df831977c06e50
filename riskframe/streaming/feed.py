"""Ingest the payment and identity streams into the scoring service's store.

An identity row may arrive long before or after its payment. Storing pre-joined rows would leave some payments
permanently without device attributes, and a stream-stream join would need a watermark that drops late data.
Instead, each stream writes to its own store, and lookups join only the requested rows. Both streams are stateless.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskframe.operators.joins import join_identity
from riskframe.schema import (
    IDENTITY_COLUMNS,
    KEY_COLUMN,
    UNLABELLED_COLUMNS,
    declared_schema,
)
from riskframe.sources.keyed import FILE_ROWS, KeyedStore
from riskframe.sources.storage import exists
from riskframe.streaming.io import read_stream, start


class FedStore:
    """Payments and identity rows, each deduplicated by id. A ``ScoringService`` reads it like a ``KeyedStore``."""

    def __init__(
        self, spark: SparkSession, folder: str, rows_per_file: int = FILE_ROWS
    ) -> None:
        self.spark = spark
        self.transactions, self.identity = (
            KeyedStore(
                spark,
                f"{folder}/{name}",
                rows_per_file,
                StructType.fromDDL(declared_schema(columns)),
            )
            for name, columns in (
                ("transactions", UNLABELLED_COLUMNS),
                ("identity", IDENTITY_COLUMNS),
            )
        )

    @cached_property
    def schema(self) -> StructType:
        """The schema of the joined raw rows."""
        return StructType(
            [
                *self.transactions.schema,
                *(field for field in self.identity.schema if field.name != KEY_COLUMN),
            ]
        )

    def feed(
        self,
        transactions_inbox: str,
        identity_inbox: str,
        follow: bool = False,
        files_per_batch: int | None = None,
    ) -> None:
        """Ingest the Parquet files from both inboxes. With ``follow``, keep polling for new files.

        The store is compacted after each batch. Retrying a batch after a restart is idempotent, and the first row
        stored for each id is kept. If either stream fails, the other is stopped.
        """
        active_queries: list[StreamingQuery] = []
        try:
            for store, inbox in (
                (self.transactions, transactions_inbox),
                (self.identity, identity_inbox),
            ):
                active_queries.append(
                    _start_ingest_stream(store, inbox, follow, files_per_batch)
                )
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()

    def rows(self) -> DataFrame:
        """Return all stored payments joined with their identity columns."""
        return join_identity(self.transactions.rows(), self.identity.rows())

    def rows_among(self, ids_df: DataFrame, n_ids: int) -> DataFrame:
        """Return a superset of the raw rows for the given ids, skipping files that cannot contain them."""
        return join_identity(
            self.transactions.rows_among(ids_df, n_ids),
            self.identity.rows_among(ids_df, n_ids),
        )


def _start_ingest_stream(
    store: KeyedStore, inbox: str, follow: bool, files_per_batch: int | None
) -> StreamingQuery:
    def write_batch(batch_df: DataFrame, _: int) -> None:
        store.add(batch_df)
        store.compact()

    stream_df = read_stream(store.spark, inbox, store.schema.toDDL(), files_per_batch)
    return start(stream_df.writeStream.foreachBatch(write_batch), store.folder, follow)


def open_store(spark: SparkSession, folder: str) -> FedStore | KeyedStore:
    """Open the payment store in ``folder``, detecting whether it holds streamed or pre-joined rows."""
    return (
        FedStore(spark, folder)
        if exists(spark, f"{folder}/transactions")
        else KeyedStore(spark, folder)
    )

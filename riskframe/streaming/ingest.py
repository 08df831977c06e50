"""Validate a stream of payment lines and keep the latest valid record for each id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, size
from pyspark.sql.streaming import StreamingQuery

from riskframe.functions import sqltext
from riskframe.operators.joins import first_per_group
from riskframe.operators.validation import broken_rules, parse_line_key, parse_lines
from riskframe.schema import KEY_COLUMN, TRANSACTION_COLUMNS, declared_type
from riskframe.sources.deliveries import LINES_SCHEMA, filter_data_lines
from riskframe.streaming.io import BatchTable, start

PAYMENT_TYPES = {name: declared_type(name) for name in TRANSACTION_COLUMNS}


def _get_latest_records(df: DataFrame) -> DataFrame:
    return first_per_group(df, [KEY_COLUMN], [desc("line_id")])


class PaymentIngest:
    """Upserts valid lines by id and quarantines invalid lines with their rule violations.

    The highest ``line_id`` is always kept, so the result is independent of arrival order and batching, and the
    stream is stateless. Rewriting the table on every batch would get more expensive as it grows, so it uses
    merge-on-read: each batch stores only its changes, and readers merge them with the latest snapshot. The first
    snapshot is taken after ``batches_per_snapshot`` batches and another each time the batch count doubles, so
    a steadily growing table is copied about twice in total.
    """

    def __init__(
        self, spark: SparkSession, folder: str, batches_per_snapshot: int = 50
    ) -> None:
        schema = sqltext.ddl({"line_id": "bigint", **PAYMENT_TYPES})
        self.folder = folder
        self.batches_per_snapshot = batches_per_snapshot
        self.changes = BatchTable(spark, f"{folder}/changes", schema)
        self.snapshots = BatchTable(spark, f"{folder}/snapshots", schema)
        self.quarantine = BatchTable(
            spark, f"{folder}/quarantine", f"{LINES_SCHEMA}, broken_rules array<string>"
        )

    def start(self, raw_lines_df: DataFrame, follow: bool = False) -> StreamingQuery:
        """Start ingesting labelled payments from a stream of raw lines."""
        validated_df = filter_data_lines(raw_lines_df, "train_transaction").withColumn(
            "broken_rules", broken_rules()["rule"]
        )
        return start(
            validated_df.writeStream.foreachBatch(self._upsert), self.folder, follow
        )

    def payments(self) -> DataFrame:
        """Return the latest record for each id, with its ``line_id`` and all payment columns."""
        snapshot_ids = self.snapshots.batch_ids()[-1:]
        change_ids = [
            batch_id
            for batch_id in self.changes.batch_ids()
            if batch_id > max(snapshot_ids, default=-1)
        ]
        df = self.changes.read(change_ids)
        if snapshot_ids:
            df = df.union(self.snapshots.read(snapshot_ids))
        return _get_latest_records(df) if len(snapshot_ids + change_ids) > 1 else df

    def _upsert(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = size("broken_rules") == 0
        self.quarantine.append(batch_df.where(~is_valid), batch_id)
        # Deduplicate the raw lines first to avoid fully parsing superseded records.
        keyed_df = batch_df.where(is_valid).select(
            parse_line_key(TRANSACTION_COLUMNS).alias(KEY_COLUMN),
            "line_id",
            "line_text",
        )
        self.changes.append(
            parse_lines(_get_latest_records(keyed_df), PAYMENT_TYPES, keep=["line_id"]),
            batch_id,
        )
        intervals, remainder = divmod(batch_id + 1, self.batches_per_snapshot)
        if not remainder and intervals.bit_count() == 1:
            self.snapshots.append(self.payments(), batch_id)

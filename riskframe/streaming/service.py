"""Streaming scoring service that can switch models without a restart."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_contains, col
from pyspark.sql.streaming import StreamingQuery

from riskframe.functions import sqltext
from riskframe.models.served import DEFAULT_MODEL, ServedModels
from riskframe.operators.promotion import CHALLENGER, served_versions
from riskframe.plans.calls import (
    AUDIT_SCHEMA,
    EXPLANATION_TYPES,
    answer_calls,
    audit_records,
)
from riskframe.schema import KEY_COLUMN
from riskframe.sources.keyed import KeyedStore
from riskframe.sources.storage import (
    caching,
    next_sequence_number,
    read_document,
    write_document,
)
from riskframe.streaming.feed import FedStore
from riskframe.streaming.io import BatchTable, start

RESPONSE_TYPES = {
    "call_id": "bigint",
    "request_id": "string",
    "received_at": "timestamp",
    KEY_COLUMN: "bigint",
    "status": "string",
    "probability": "double",
    "is_fraud": "boolean",
    "risk_level": "string",
    "served_model": "string",
    "overrides_used": "boolean",
    **EXPLANATION_TYPES,
}


class ScoringService:
    """Appends one response per call and one JSON audit record per scored call.

    ``load_models`` builds models from rows of ``versions_df``; it runs once at startup and once per switch. Switches
    are persisted in the service's folder, so they survive a restart. ``explain_top`` sets how many top contributing
    features each response includes.

    ``payments`` holds complete raw rows, so it supports any model and is not written to on startup or a switch. Each
    batch reads only the files and row groups for its ids and the columns its models need, and sees all rows added
    so far.
    """

    def __init__(
        self,
        payments: KeyedStore | FedStore,
        versions_df: DataFrame,
        load_models: Callable[[DataFrame], ServedModels],
        folder: str,
        explain_top: int = 0,
    ) -> None:
        self.spark = payments.spark
        self.payments = payments
        self.versions = versions_df
        self.load = load_models
        self.folder = folder
        self.explain_top = explain_top
        self.answers = BatchTable(
            self.spark, f"{folder}/answers", sqltext.ddl(RESPONSE_TYPES)
        )
        self.audit = BatchTable(self.spark, f"{folder}/audit", AUDIT_SCHEMA, "json")

        self._switched: dict[str, int] = {}
        for switch_id in range(1, next_sequence_number(self.spark, folder, "switch=")):
            self._switched.update(
                read_document(self.spark, f"{folder}/switch={switch_id}") or {}
            )
        self.models = self._models_after(self._switched)

    def start(self, calls_df: DataFrame, follow: bool = False) -> StreamingQuery:
        """Start scoring a stream of calls that conform to ``CALLS_SCHEMA``."""
        return start(
            calls_df.writeStream.foreachBatch(self._answer), self.folder, follow
        )

    def switch(self, name: str = DEFAULT_MODEL, alias: str = CHALLENGER) -> None:
        """Switch model ``name`` to the version with ``alias``, including its threshold, starting with the next batch.

        Raises ``LookupError`` and leaves the service unchanged if the version does not exist or cannot be loaded.
        """
        target_version = self.versions.where(
            (col("model_name") == name) & array_contains("aliases", alias)
        ).first()
        if target_version is None:
            raise LookupError(f"no version of {name!r} has the alias {alias!r}")
        model_overrides = self._switched | {name: target_version.model_id}
        models = self._models_after(model_overrides)
        if not models.available(name):
            raise LookupError(f"{name}:{target_version.model_version} cannot be loaded")
        switch_id = next_sequence_number(self.spark, self.folder, "switch=")
        write_document(self.spark, f"{self.folder}/switch={switch_id}", model_overrides)
        self._switched, self.models = model_overrides, models

    def _models_after(self, model_overrides: dict[str, int]) -> ServedModels:
        unchanged_df = (
            served_versions(self.versions)
            .drop("by_alias")
            .where(~col("model_name").isin(*model_overrides))
        )
        overrides_df = self.versions.where(
            col("model_id").isin(*model_overrides.values())
        )
        return self.load(unchanged_df.unionByName(overrides_df))

    def _answer(self, calls_df: DataFrame, batch_id: int) -> None:
        if not self.answers.has(batch_id):
            with caching() as cache:
                responses_df = answer_calls(
                    calls_df,
                    self.payments,
                    self.models,
                    explain_top=self.explain_top,
                    keep=cache,
                )
                self.answers.append(responses_df.select(*RESPONSE_TYPES), batch_id)
        self.audit.append(audit_records(self.answers.read([batch_id])), batch_id)

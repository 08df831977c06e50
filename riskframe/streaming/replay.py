"""Replay logged calls through the scoring service to test a change before applying it in production.

The log is replayed in two waves, before and after the change. Each function returns the responses with a ``wave``
column.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from riskframe.models.served import DEFAULT_MODEL
from riskframe.plans.calls import CALLS_SCHEMA
from riskframe.sources.tables import Payments
from riskframe.streaming.io import BatchTable, read_stream
from riskframe.streaming.service import ScoringService

logger = logging.getLogger(__name__)


class _ReplayInbox:
    """Replay inbox in the service's folder. Wave 1 holds the calls before ``change_at`` and wave 2 the rest."""

    def __init__(
        self, service: ScoringService, calls_df: DataFrame, change_at: datetime
    ) -> None:
        self.calls = calls_df
        self.number = when(col("received_at") < lit(change_at), 1).otherwise(2)
        self.inbox = BatchTable(service.spark, f"{service.folder}/inbox", CALLS_SCHEMA)

    def send(self, wave: int) -> DataFrame:
        """Idempotently write a wave to the inbox and return the inbox as a streaming DataFrame."""
        self.inbox.append(self.calls.where(self.number == wave), wave)
        return read_stream(self.inbox.spark, self.inbox.finished_pattern, CALLS_SCHEMA)


def replay_with_model_switch(
    service: ScoringService,
    calls_df: DataFrame,
    switch_at: datetime,
    name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Replay calls, switching model ``name`` to its challenger at ``switch_at`` without stopping the service."""
    inbox = _ReplayInbox(service, calls_df, switch_at)
    query = service.start(inbox.send(1), follow=True)
    try:
        query.processAllAvailable()
        try:
            service.switch(name)
        except LookupError as error:
            logger.warning("the switch failed and the served version stays: %s", error)
        inbox.send(2)
        # Wait twice: the first call can return early due to a poll that started before the files were written.
        query.processAllAvailable()
        query.processAllAvailable()
    finally:
        query.stop()
    return service.answers.read().withColumn("wave", inbox.number)


def replay_with_delivery(
    service_factory: Callable[[], ScoringService],
    calls_df: DataFrame,
    stop_at: datetime,
    new_rows: DataFrame | Payments,
) -> DataFrame:
    """Replay calls until ``stop_at``, add the raw ``new_rows`` to the store, and resume with a new service instance."""
    service = service_factory()
    inbox = _ReplayInbox(service, calls_df, stop_at)
    service.start(inbox.send(1)).awaitTermination()
    service.payments.add(new_rows)
    service = service_factory()
    service.start(inbox.send(2)).awaitTermination()
    return service.answers.read().withColumn("wave", inbox.number)

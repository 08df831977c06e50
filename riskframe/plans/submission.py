"""Score delivered, unlabelled CSV files and write the submission file."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from riskframe.models.served import ServedModels
from riskframe.operators.joins import join_identity
from riskframe.schema import (
    IDENTITY_COLUMNS,
    KEY_COLUMN,
    LABEL_COLUMN,
    UNLABELLED_COLUMNS,
)
from riskframe.sources.deliveries import Delivery, get_latest_lines, parse_typed_rows
from riskframe.sources.publishing import Export, publish

SUBMISSION = "submission"


def write_submission(
    delivery: Delivery, models: ServedModels, model_name: str, path: str
) -> DataFrame:
    """Publish a CSV with the fraud probability predicted by ``model_name`` for each ID in ``sample_submission``.

    Lines are deduplicated by ID, keeping the last delivered, and lines without an integer ID are ignored. IDs with
    no matching payment get a null probability. If the model is unavailable, the submission is empty. Each call
    creates a new release under ``path``, which ``current_release`` locates. Returns the published table, read back.
    """

    def read_latest_lines(dataset: str) -> DataFrame:
        return get_latest_lines(
            delivery.of_dataset(dataset).records, delivery.header(dataset)
        )

    submission_ids = (
        read_latest_lines("sample_submission")
        .select(KEY_COLUMN)
        .where(lit(models.available(model_name) is not None))
    )

    def parse_dataset(dataset: str, expected_columns: Sequence[str]) -> DataFrame:
        # Filter the raw lines first so that only rows needed for the submission are parsed.
        return parse_typed_rows(
            read_latest_lines(dataset).join(submission_ids, KEY_COLUMN, "left_semi"),
            delivery.header(dataset),
            expected_columns,
        )

    payments = join_identity(
        parse_dataset("test_transaction", UNLABELLED_COLUMNS),
        parse_dataset("test_identity", IDENTITY_COLUMNS),
    )
    scores = models.score_all(payments).where(
        models.fact("name", "string") == model_name
    )
    submission = submission_ids.join(
        scores.select(KEY_COLUMN, col("probability").alias(LABEL_COLUMN)),
        KEY_COLUMN,
        "left",
    )
    return publish(
        submission.sparkSession, path, {SUBMISSION: Export(submission, "csv")}
    ).read(SUBMISSION)

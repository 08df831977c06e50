"""Incrementally rebuild a saved, evaluated model from delivered CSV files.

Each stage's output path is keyed by a fingerprint of its inputs and settings, and its manifest (``stage.json``)
is written on completion. A stage is skipped and its result reused if the manifest already exists.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from riskframe.functions import sqltext
from riskframe.models.matrix import FoldMatrix
from riskframe.operators.splits import content_digest
from riskframe.plans.preparation import prepare, read_prepared
from riskframe.plans.training import write_training_report, train_model
from riskframe.schema import KEY_COLUMN, TRAIN, VALIDATION
from riskframe.session import run_concurrently
from riskframe.settings import Settings
from riskframe.sources.deliveries import Delivery
from riskframe.sources.storage import (
    fingerprint,
    create_local_dataframe,
    read_document,
    write_document,
)
from riskframe.sources.tables import Payments, to_raw_rows

logger = logging.getLogger(__name__)

TRAINING_SECTIONS = ("split", "features", "model", "stopping", "evaluation")
RESULT_TYPES = {
    **dict.fromkeys(
        (
            "files_written",
            "files_rejected",
            "n_rows",
            "n_with_identity",
            "n_train",
            "n_val",
        ),
        "bigint",
    ),
    "roc_auc": "double",
}


def rebuild(
    delivery: Delivery, folder: str, settings: Settings = Settings()
) -> DataFrame:
    """Prepare the delivery, train on the prepared tables, and return a single-row summary of both stages."""
    spark = delivery.scan.sparkSession
    files_digest = content_digest(delivery.lines.drop("line_id")).first().digest
    prepare_result = _run_stage(
        spark,
        folder,
        "prepare",
        {"files": files_digest},
        lambda output: _prepare(delivery, output),
    )
    tables_path = prepare_result["tables"]
    inputs = {
        "tables": tables_path,
        "settings": {
            name: asdict(getattr(settings, name)) for name in TRAINING_SECTIONS
        },
    }
    train_result = _run_stage(
        spark,
        folder,
        "train",
        inputs,
        lambda output: _train(spark, tables_path, output, settings),
    )
    summary = prepare_result | train_result
    return create_local_dataframe(
        spark, [[summary[name] for name in RESULT_TYPES]], sqltext.ddl(RESULT_TYPES)
    )


def _run_stage(
    spark: SparkSession,
    folder: str,
    name: str,
    inputs: dict,
    run: Callable[[str], dict],
) -> dict:
    output = f"{folder}/{name}-{fingerprint(inputs)}"
    manifest = read_document(spark, f"{output}/stage.json")
    logger.info(
        "stage %s: %s %s", name, "running in" if manifest is None else "reusing", output
    )
    if manifest is None:
        manifest = {"stage": name, "inputs": inputs, "result": run(output)}
        write_document(spark, f"{output}/stage.json", manifest)
    return manifest["result"]


def _prepare(delivery: Delivery, output: str) -> dict:
    counts = prepare(delivery, output).selectExpr(
        "count_if(status = 'written') AS files_written",
        "count_if(status = 'rejected') AS files_rejected",
        "sum(IF(dataset = 'train_transaction', stored_rows, 0)) AS n_rows",
    )
    return {"tables": output, **counts.first().asDict()}


def _train(spark: SparkSession, tables: str, output: str, settings: Settings) -> dict:
    transactions = to_raw_rows(read_prepared(spark, tables, "train_transaction"))
    identity = to_raw_rows(read_prepared(spark, tables, "train_identity"))
    matrix = FoldMatrix.of_payments(Payments(transactions, identity), settings)
    trained = train_model(matrix, settings)
    # Use a separate folder per attempt, since an interrupted attempt may have left a partial artifact.
    attempt_id = uuid.uuid4().hex
    report, n_with_identity, _ = run_concurrently(
        spark,
        lambda: write_training_report(
            trained, matrix, attempt_id, f"{output}/{attempt_id}/reports", settings
        ).first(),
        transactions.join(identity, KEY_COLUMN, "left_semi").count,
        lambda: trained.model.save(f"{output}/{attempt_id}/model"),
    )
    return {
        "model": f"{output}/{attempt_id}/model",
        "n_with_identity": n_with_identity,
        "n_train": matrix.size(TRAIN),
        "n_val": matrix.size(VALIDATION),
        "roc_auc": report.roc_auc,
    }

"""Sample full validation rows for payment lookups in a scoring demo."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskframe.operators.joins import deduplicate_by_key, prefilter_by_ids
from riskframe.operators.sampling import stratified_sample
from riskframe.operators.splits import fold_conditions
from riskframe.schema import KEY_COLUMN, LABEL_COLUMN, VALIDATION
from riskframe.settings import SplitSettings
from riskframe.sources.results import write_result
from riskframe.sources.tables import Payments


def write_scoring_sample(
    payments: Payments,
    folder: str,
    size: int = 5000,
    seed: int = 42,
    split: SplitSettings = SplitSettings(),
) -> DataFrame:
    """Write a stratified sample with all raw columns and ``sample_position``, and read it back.

    Sampling uses only IDs and labels to avoid shuffling full-width rows that are not selected.
    """
    validation = payments.transactions.where(
        fold_conditions(payments.transactions, split)[VALIDATION]
    )
    sampled_ids = stratified_sample(
        validation.select(KEY_COLUMN, LABEL_COLUMN), size, seed
    ).drop(LABEL_COLUMN)
    with_identity = Payments(sampled_ids, payments.identity).joined()
    with_identity = with_identity.select(
        *with_identity.drop("sample_position").columns, "sample_position"
    )
    sample = deduplicate_by_key(
        prefilter_by_ids(validation, sampled_ids, at_most=size)
    ).join(with_identity, KEY_COLUMN)
    return write_result(sample, f"{folder}/scoring_sample")

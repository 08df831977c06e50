"""Stateless row-level features.

Each step returns a ``withColumns`` mapping of columns to add or replace, which is empty if its inputs are missing.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, cos, sin

from riskframe.features.stages import HasFeatureSettings, Stage
from riskframe.functions import payments
from riskframe.schema import (
    AMOUNT_COLUMN,
    DEVICE_COLUMNS,
    EMAIL_COLUMNS,
    TIME_COLUMN,
    columns_with_prefix,
    numbered_columns,
    text_columns,
)
from riskframe.settings import FeatureSettings

# Numeric identity columns that hold categorical codes rather than measurements.
ID_CODE_COLUMNS = numbered_columns(
    "id_", (1, *range(3, 12), 13, 14, *range(17, 23), 24, 25, 26, 32), width=2
)


def identity_flag(df: DataFrame) -> dict[str, Column]:
    """Derive ``has_identity``: whether any device column is non-null. A matching identity row may still have none."""
    device_columns = [name for name in DEVICE_COLUMNS if name in df.columns]
    return (
        {"has_identity": payments.any_not_null(device_columns).cast("tinyint")}
        if device_columns
        else {}
    )


def email_features(df: DataFrame) -> dict[str, Column]:
    """Normalise the email domains and flag matching payer and recipient domains in ``p_r_domain_match``."""
    domains = {
        name: payments.normalized_domain(col(name))
        for name in EMAIL_COLUMNS
        if name in df.columns
    }
    if len(domains) < len(EMAIL_COLUMNS):
        return domains
    payer_domain, recipient_domain = domains.values()
    return domains | {
        "p_r_domain_match": (payer_domain == recipient_domain).cast("float")
    }


def device_features(df: DataFrame, column: str = "DeviceInfo") -> dict[str, Column]:
    """Extract ``device_os`` and ``device_brand`` from the device description."""
    if column not in df.columns:
        return {}
    description = col(column)
    return {
        "device_os": payments.device_os(description),
        "device_brand": payments.device_brand(description),
    }


def match_flags(df: DataFrame) -> dict[str, Column]:
    """Encode the match columns as 1, 0 or -1; ``M4`` is categorical and remains a string."""
    return {
        name: (payments.match_category if name == "M4" else payments.match_flag)(
            col(name)
        )
        for name in columns_with_prefix(text_columns(df), "M")
    }


def time_parts(df: DataFrame, column: str = TIME_COLUMN) -> dict[str, Column]:
    """Extract the hour of day, day of week and day of month."""
    cycles = payments.TIME_CYCLES if column in df.columns else ()
    return {cycle: payments.cycle_step(col(column), cycle) for cycle in cycles}


def cyclic_time(df: DataFrame, column: str = TIME_COLUMN) -> dict[str, Column]:
    """Compute the cyclical sine and cosine encoding of each time part."""
    cycles = payments.TIME_CYCLES if column in df.columns else ()
    angles = {cycle: payments.cycle_angle(col(column), cycle) for cycle in cycles}
    trig_funcs = {"sin": sin, "cos": cos}
    return {
        f"{cycle}_{name}": func(angle)
        for cycle, angle in angles.items()
        for name, func in trig_funcs.items()
    }


def amount_features(df: DataFrame, column: str = AMOUNT_COLUMN) -> dict[str, Column]:
    """Derive the log-transformed amount and a flag for whole-number amounts."""
    if column not in df.columns:
        return {}
    amount = col(column)
    return {
        f"{column}_log": payments.log_amount(amount),
        "is_round_amount": payments.is_round_amount(amount),
    }


def codes_as_categories(
    df: DataFrame, columns: Sequence[str] = ID_CODE_COLUMNS
) -> dict[str, Column]:
    """Convert numeric codes to strings so they are imputed and encoded like other categorical columns."""
    dtypes = dict(df.dtypes)
    numeric_columns = [
        name for name in columns if dtypes.get(name, "string") != "string"
    ]
    return {name: payments.float_text(name) for name in numeric_columns}


class RowFeatures(Transformer, HasFeatureSettings, Stage):
    """Applies all row-level feature steps enabled in the settings as a single projection."""

    def __init__(self, settings: FeatureSettings = FeatureSettings()) -> None:
        super().__init__()
        self.settings = settings

    def _transform(self, dataset: DataFrame) -> DataFrame:
        settings = self.settings
        steps = {
            identity_flag: settings.has_identity,
            email_features: settings.email_domain,
            device_features: settings.device_os or settings.device_brand,
            match_flags: settings.match_flags,
            time_parts: settings.time_parts,
            cyclic_time: settings.cyclical,
            codes_as_categories: settings.id_codes_encoding,
            amount_features: settings.log_amount or settings.is_round_amount,
        }
        column_maps = [step(dataset) for step, enabled in steps.items() if enabled]
        return dataset.withColumns(
            {
                name: column
                for columns in column_maps
                for name, column in columns.items()
            }
        )

"""Feature selection: the declared features and anonymized ``V`` columns, excluding redundant columns."""

from __future__ import annotations

from collections.abc import Collection, Iterator, Sequence
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame

from riskframe.features.encoders import card_features
from riskframe.functions import sqltext
from riskframe.functions.payments import TIME_CYCLES
from riskframe.operators.moments import Moments, moments
from riskframe.schema import (
    AMOUNT_COLUMN,
    DEVICE_COLUMNS,
    EMAIL_COLUMNS,
    ID_COLUMNS,
    KEY_COLUMN,
    LABEL_COLUMN,
    MATCH_COLUMNS,
    TIME_COLUMN,
    columns_with_prefix,
    numbered_columns,
    numeric_columns,
)
from riskframe.settings import FeatureSettings
from riskframe.sources.storage import create_local_dataframe

# Raw columns declared as features, in feature matrix order.
RAW_FEATURES = (
    *(AMOUNT_COLUMN, TIME_COLUMN, "dist1", "dist2", "ProductCD", "card4", "card6"),
    *EMAIL_COLUMNS,
    *MATCH_COLUMNS,
    *("card1", "card2", "card3", "card5", "addr1", "addr2"),
    *numbered_columns("C", (1, 2, *range(4, 15))),
    *numbered_columns("D", (1, 3, 4, 5, 10, 11, 15)),
    *DEVICE_COLUMNS,
    *ID_COLUMNS,
)

# DeviceInfo is free text, so models use only the OS, brand and frequency features derived from it.
EXCLUDED_COLUMNS = (KEY_COLUMN, LABEL_COLUMN, "DeviceInfo")

SELECTION_RESULT_SCHEMA = (
    "column_name string, sample_variance double, verdict string, correlated_with string"
)


def declared_features(settings: FeatureSettings = FeatureSettings()) -> list[str]:
    """Return the raw and engineered features enabled by the settings, before any data-dependent filtering."""
    engineered = [
        (settings.time_parts, list(TIME_CYCLES)),
        (
            settings.cyclical,
            [
                f"{cycle}_{component}"
                for cycle in TIME_CYCLES
                for component in ("sin", "cos")
            ],
        ),
        (settings.has_identity, ["has_identity"]),
        (settings.log_amount, [f"{AMOUNT_COLUMN}_log"]),
        (settings.is_round_amount, ["is_round_amount"]),
        (settings.email_domain, ["p_r_domain_match"]),
        (settings.device_os, ["device_os"]),
        (settings.device_brand, ["device_brand"]),
        (
            settings.frequency_encoding,
            [f"{name}_freq" for name in settings.frequency_columns],
        ),
        (settings.card_aggregations, list(card_features(settings.card_statistics))),
    ]
    enabled_features = [
        name for enabled, names in engineered if enabled for name in names
    ]
    requested = dict.fromkeys(
        [*RAW_FEATURES, *settings.extra_columns, *enabled_features]
    )
    return [name for name in requested if name not in settings.excluded_columns]


class SelectionResult(NamedTuple):
    """The redundancy filter's result for one column: ``kept``, ``low_variance`` or ``correlated``."""

    column_name: str
    sample_variance: float | None
    verdict: str
    correlated_with: str | None


def check_redundancy(
    train_df: DataFrame, settings: FeatureSettings = FeatureSettings()
) -> list[SelectionResult]:
    """Check the count (``C``) and anonymized (``V``) columns for redundancy, as separate groups in a single scan.

    A column is dropped if it has low variance or is highly correlated with a lower-numbered column that passes the
    variance threshold, even one that is itself dropped. If no column in a group passes, the whole group is kept.
    """
    numeric = numeric_columns(train_df)
    column_groups = [
        (
            columns_with_prefix(numeric, "C") if settings.count_corr_filter else [],
            settings.max_count_correlation,
        ),
        (
            columns_with_prefix(numeric, "V") if settings.v_features else [],
            settings.max_v_correlation,
        ),
    ]
    candidates = [name for columns, _ in column_groups for name in columns]
    if not candidates:
        return []
    summary = moments(train_df, candidates)
    return [
        result
        for columns, max_correlation in column_groups
        for result in _check_column_group(
            summary, columns, settings.min_variance, max_correlation
        )
    ]


def _check_column_group(
    summary: Moments, columns: list[str], min_variance: float, max_correlation: float
) -> Iterator[SelectionResult]:
    indices = [summary.columns.index(name) for name in columns]
    passes_variance = np.round(summary.variance, 9) > min_variance
    is_correlated = np.round(np.abs(summary.r), 9) > max_correlation
    passing_indices = [i for i in indices if passes_variance[i]]
    for name, i in zip(columns, indices):
        variance = None if np.isnan(summary.variance[i]) else float(summary.variance[i])
        if passes_variance[i]:
            correlated_with = next(
                (
                    summary.columns[j]
                    for j in passing_indices
                    if j < i and is_correlated[i, j]
                ),
                None,
            )
            yield SelectionResult(
                name,
                variance,
                "correlated" if correlated_with else "kept",
                correlated_with,
            )
        else:
            yield SelectionResult(
                name, variance, "low_variance" if passing_indices else "kept", None
            )


def select_features(
    available: Collection[str],
    results: Sequence[SelectionResult],
    settings: FeatureSettings = FeatureSettings(),
) -> list[str]:
    """Return the available, non-redundant declared features, then the retained ``V`` columns in lexicographic order."""
    redundant = {result.column_name for result in results if result.verdict != "kept"}
    excluded = {*EXCLUDED_COLUMNS, *settings.excluded_columns, *redundant}
    v_columns = sorted(
        columns_with_prefix([result.column_name for result in results], "V")
    )
    declared = [
        name
        for name in declared_features(settings)
        if not columns_with_prefix([name], "V")
    ]
    return [
        name
        for name in [*declared, *v_columns]
        if name in available and name not in excluded
    ]


def audit_features(
    features_df: DataFrame, feature_names: Sequence[str], declared: Sequence[str]
) -> DataFrame:
    """Check an assembled ``features`` column for nulls, NaNs, ID or label leakage, and undeclared or missing features."""
    # array_contains is false only if there are no NaNs or nulls, so clean rows skip the per-element filter.
    is_clean = f"size(features) = {len(feature_names)} AND NOT array_contains(features, float('NaN'))"
    is_missing = "isnan(get(features, slot)) OR get(features, slot) IS NULL"
    missing_names_expr = (
        f"filter({sqltext.texts(feature_names)}, (name, slot) -> {is_missing})"
    )
    missing_df = features_df.selectExpr(
        f"explode(IF({is_clean}, NULL, {missing_names_expr})) AS feature"
    )

    def classify_feature(name: str) -> str:
        if name in (KEY_COLUMN, LABEL_COLUMN):
            return "leak" if name in feature_names else "excluded"
        if name not in feature_names:
            return "lost"
        return "ok" if name in declared else "undeclared"

    audited_columns = dict.fromkeys(
        [KEY_COLUMN, LABEL_COLUMN, *declared, *feature_names]
    )
    rows = [
        (name, name in declared, name in feature_names, classify_feature(name))
        for name in audited_columns
    ]
    schema = "feature string, is_declared boolean, is_present boolean, verdict string"
    audit_df = create_local_dataframe(features_df.sparkSession, rows, schema)
    return audit_df.join(
        missing_df.groupBy("feature").count(), "feature", "left"
    ).selectExpr(
        *audit_df.columns, "IF(is_present, coalesce(count, 0), NULL) AS n_null"
    )

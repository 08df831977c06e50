"""Brute-force reference implementations used to verify the library's results."""

from __future__ import annotations

import csv
import json
import math
import re
from itertools import combinations

import numpy as np
import pandas as pd

from riskframe.schema import IDENTITY_COLUMNS, INTEGER_BITS, TEXT_COLUMNS, declared_type
from tests.support import records

# Microsoft email domains, and upper-case substrings that identify a device's OS or brand. The first match is used.
MICROSOFT_DOMAINS = {
    f"{name}.{tld}"
    for name in ("outlook", "hotmail", "live", "msn")
    for tld in ("com", "example")
}
OS_MARKERS = {
    "android": ("ANDROID", "BUILD/", "LRX", "MMB", "NRD", "KOT", "LMY", "JZO", "KTU"),
    "ios": ("IOS", "IPHONE", "IPAD"),
    "windows": ("WINDOWS", "WOW64"),
    "macos": ("MACOS", "MAC OS"),
    "linux": ("LINUX",),
}
BRAND_MARKERS = {
    "samsung": ("SAMSUNG", "SM-"),
    "lg": ("LG",),
    "huawei": ("HUAWEI", "HONOR"),
    "apple": ("APPLE", "IPHONE", "IPAD"),
    "xiaomi": ("XIAOMI", "MI "),
    "motorola": ("MOTO",),
    "google": ("GOOGLE", "PIXEL", "NEXUS"),
    "htc": ("HTC",),
    "lenovo": ("LENOVO",),
    "sony": ("SONY", "XPERIA"),
    "nokia": ("NOKIA",),
    "oneplus": ("ONEPLUS",),
}


def roc_auc(labels, scores) -> float | None:
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    score_diffs = scores[labels == 1][:, None] - scores[labels == 0]
    return float((np.sign(score_diffs) + 1).mean() / 2) if score_diffs.size else None


def average_precision(labels, scores) -> float:
    labels, scores = np.asarray(labels), np.asarray(scores)
    precisions = [labels[scores >= score].mean() for score in scores[labels == 1]]
    return float(np.mean(precisions)) if precisions else 0.0


def redundant_columns(
    train: pd.DataFrame, prefix: str, max_correlation: float
) -> dict[str, str | None]:
    """Map each redundant column with ``prefix`` to the first column it correlates with, or None for low variance."""
    group_df = train.filter(regex=rf"^{prefix}\d+$").astype(float)
    varying_df = group_df.loc[:, group_df.var() > 0.01]
    is_correlated = varying_df.corr().abs() > max_correlation
    dropped = {name: None for name in group_df if name not in varying_df}
    for position, name in enumerate(varying_df):
        if correlated_columns := [
            other
            for other in varying_df.columns[:position]
            if is_correlated.at[name, other]
        ]:
            dropped[name] = correlated_columns[0]
    return dropped


def _normalise_domain(domain: str | None) -> str | None:
    if pd.isna(domain) or domain.strip().lower() in ("", "nan"):
        return domain
    return (
        "microsoft"
        if domain.strip().lower() in MICROSOFT_DOMAINS
        else domain.strip().lower()
    )


def _classify_by_markers(text: str | None, markers: dict, fallback: str) -> str:
    if pd.isna(text):
        return "missing"
    return next(
        (
            name
            for name, terms in markers.items()
            if any(term in text.upper() for term in terms)
        ),
        fallback,
    )


def _add_row_features(raw: pd.DataFrame) -> pd.DataFrame:
    features = {
        name: raw[name].map(_normalise_domain)
        for name in ("P_emaildomain", "R_emaildomain")
    }
    payer, recipient = features.values()
    amount = raw.TransactionAmt.astype(float)
    features["p_r_domain_match"] = (
        (payer == recipient).astype(float).where(payer.notna() & recipient.notna())
    )
    features["has_identity"] = raw.DeviceType.notna() | raw.DeviceInfo.notna()
    features["device_os"] = raw.DeviceInfo.map(
        lambda text: _classify_by_markers(text, OS_MARKERS, "unknown")
    )
    features["device_brand"] = raw.DeviceInfo.map(
        lambda text: _classify_by_markers(text, BRAND_MARKERS, "other")
    )
    features["TransactionAmt_log"] = np.log1p(amount.where(amount > -1))
    features["is_round_amount"] = (amount % 1 == 0).astype(float).where(amount.notna())
    for name, flags in raw.filter(regex=r"^M\d$").items():
        valid_categories = flags.where(flags.isin(["M0", "M1", "M2"]))
        features[name] = (
            valid_categories if name == "M4" else flags.map({"T": 1, "F": 0}).fillna(-1)
        )
    for name, unit, period in (
        ("hour_of_day", 3600, 24),
        ("day_of_week", 86400, 7),
        ("day_of_month", 86400, 30),
    ):
        features[name] = raw.TransactionDT // unit % period
        features[f"{name}_sin"] = np.sin(2 * np.pi * features[name] / period)
        features[f"{name}_cos"] = np.cos(2 * np.pi * features[name] / period)
    return pd.DataFrame({**raw, **features})


def feature_matrix(
    train: pd.DataFrame, rows: pd.DataFrame, names: list[str]
) -> np.ndarray:
    train, rows = _add_row_features(train), _add_row_features(rows)
    card_keys = [name for name in ("card1", "card2", "card3", "card5") if name in train]
    card_stats = (
        train.astype({"TransactionAmt": float})
        .groupby(card_keys)
        .TransactionAmt.agg(["mean", "std", "max", "count"])
    )
    card_stats = rows[card_keys].join(card_stats, on=card_keys)

    def compute_feature(name: str) -> pd.Series:
        if name.endswith("_freq"):
            source = name.removesuffix("_freq")
            return rows[source].map(train[source].value_counts()).fillna(1)
        if name.startswith("card_"):
            return card_stats[name.split("_")[1]]
        if train[name].dtype == object:
            codes = {
                value: code
                for code, value in enumerate(sorted(set(train[name].fillna("missing"))))
            }
            return rows[name].fillna("missing").map(codes).fillna(-1)
        return rows[name]

    return np.column_stack(
        [compute_feature(name).astype(float).fillna(-999) for name in names]
    ).astype(np.float32)


def load_new_payments(data_dir: str) -> dict[int, dict]:
    identities = {
        row["TransactionID"]: row for row in records(data_dir, "test_identity")
    }
    null_identity = dict.fromkeys(IDENTITY_COLUMNS)
    return {
        row["TransactionID"]: identities.get(row["TransactionID"], null_identity) | row
        for row in records(data_dir, "test_transaction")
    }


def registry(data_dir: str) -> list[dict]:
    """Load all model versions, each with its ordered ``trees``."""
    trees = sorted(records(data_dir, "model_trees"), key=lambda tree: tree["tree_no"])
    return [
        version
        | {
            "trees": [
                tree["nodes"]
                for tree in trees
                if tree["model_id"] == version["model_id"]
            ]
        }
        for version in records(data_dir, "model_versions")
    ]


def served(versions: list[dict]) -> dict[str, dict]:
    eligible = [
        v for v in versions if "champion" in v["aliases"] or v["status"] == "READY"
    ]
    eligible.sort(
        key=lambda version: ("champion" in version["aliases"], version["model_version"])
    )
    return {version["model_name"]: version for version in eligible}


def tree_inputs(row: dict) -> dict:
    time = row["TransactionDT"]
    amount = row["TransactionAmt"]
    derived = {
        "hour_of_day": None if time is None else time // 3600 % 24,
        "is_round_amount": None if amount is None else float(amount % 1 == 0),
        "has_identity": float(
            row["DeviceType"] is not None or row["DeviceInfo"] is not None
        ),
    }
    sentinels = {
        name: "missing" if name in TEXT_COLUMNS else -999 for name in row | derived
    }
    return sentinels | {
        name: value for name, value in (row | derived).items() if value is not None
    }


def expected_tree_output(
    nodes: list[dict], inputs: dict, known_features, position: int = 0
) -> float:
    """Return a tree's expected output given ``known_features``, weighting all other splits by cover."""
    node = nodes[position]
    if node["feature"] is None:
        return node["leaf_value"]
    children = node["left_child"], node["right_child"]
    if node["feature"] not in known_features:
        return (
            sum(
                nodes[child]["cover"]
                * expected_tree_output(nodes, inputs, known_features, child)
                for child in children
            )
            / node["cover"]
        )
    value = inputs[node["feature"]]
    goes_left = (
        value <= node["threshold"]
        if node["category"] is None
        else value == node["category"]
    )
    return expected_tree_output(
        nodes, inputs, known_features, children[0 if goes_left else 1]
    )


def probability(version: dict, row: dict) -> float:
    inputs = tree_inputs(row)
    outputs = [
        expected_tree_output(nodes, inputs, inputs) for nodes in version["trees"]
    ]
    if version["kind"] == "forest":
        return sum(outputs) / len(outputs)
    return 1 / (1 + math.exp(-version["base_margin"] - sum(outputs)))


def shapley(trees: list[list[dict]], inputs: dict) -> dict[str, float]:
    """Compute exact Shapley values by enumerating all subsets of each tree's features."""
    values: dict[str, float] = {}
    for nodes in trees:
        features = {node["feature"] for node in nodes} - {None}
        for feature in features:
            for size in range(len(features)):
                weight = 1 / (len(features) * math.comb(len(features) - 1, size))
                for subset in combinations(features - {feature}, size):
                    contribution = expected_tree_output(
                        nodes, inputs, {*subset, feature}
                    ) - expected_tree_output(nodes, inputs, subset)
                    values[feature] = values.get(feature, 0.0) + weight * contribution
    return values


def parse_line(line: str, columns) -> dict:
    row = dict.fromkeys(columns)
    for name, text in zip(columns, next(csv.reader([line]))):
        dtype = declared_type(name)
        if dtype == "string":
            row[name] = text or None
        elif dtype in INTEGER_BITS:
            limit = 2 ** (INTEGER_BITS[dtype] - 1)
            row[name] = (
                int(text)
                if re.fullmatch(r" *[+-]?\d+ *", text) and -limit <= int(text) < limit
                else None
            )
        elif re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", text):
            row[name] = float(np.float32(text) if dtype == "float" else text)
    return row


def _override_value(name: str, value: object) -> object:
    if name in TEXT_COLUMNS:
        return value if isinstance(value, str | None) else json.dumps(value)
    if isinstance(value, str):
        return (
            float(value)
            if re.fullmatch(r" *[+-]?\d+(\.\d+)?([eE][+-]?\d+)? *", value)
            else None
        )
    return float(value) if isinstance(value, int | float) else None


def expected_response(
    request: dict, rows: dict[int, dict], models: dict[str, dict]
) -> dict:
    try:
        overrides = json.loads(
            "{}" if request["overrides"] is None else request["overrides"]
        )
    except json.JSONDecodeError:
        overrides = None
    if request["TransactionID"] is None or not isinstance(overrides, dict):
        return {"status": "bad_request"}
    row = rows.get(request["TransactionID"])
    model = models.get(
        "leafwise" if request["model_name"] is None else request["model_name"]
    )
    values = {name: _override_value(name, value) for name, value in overrides.items()}
    error_checks = {
        "not_found": lambda: row is None,
        "unknown_model": lambda: model is None,
        "unknown_column": lambda: values.keys() - row.keys(),
        "bad_value": lambda: None in values.values(),
        "model_unavailable": lambda: not model["trees"],
    }
    if status := next(
        (status for status, has_error in error_checks.items() if has_error()), None
    ):
        return {"status": status}
    score = probability(model, row | values)
    return {
        "status": "ok",
        "values": values,
        "n_overrides": len(values),
        "overrides_used": bool(values),
        "base_probability": probability(model, row),
        "probability": score,
        "is_fraud": score
        >= (0.5 if model["threshold"] is None else model["threshold"]),
        "served_model": f"{model['model_name']}:{model['model_version']}",
    }

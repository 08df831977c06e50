"""Settings and defaults for the training and evaluation jobs."""

from __future__ import annotations

import json
import tomllib
from collections.abc import Iterable, Mapping
from dataclasses import asdict, dataclass, fields, is_dataclass, replace
from typing import Any, TypeVar

from riskframe.schema import EMAIL_COLUMNS, MISSING_NUMBER, MISSING_TEXT, TIME_COLUMN

RANK_METRICS = ("roc_auc", "average_precision")

Section = TypeVar("Section")


def _require(condition: bool, message: str) -> None:
    if not condition:
        raise ValueError(message)


@dataclass(frozen=True)
class SplitSettings:
    """Train/validation split settings. ``max_train_rows=0`` keeps all train rows."""

    strategy: str = "temporal"
    time_column: str = TIME_COLUMN
    validation_share: float = 0.2
    embargo_seconds: int = 172_800
    max_train_rows: int = 0
    seed: int = 42

    def __post_init__(self) -> None:
        _require(
            self.strategy in ("temporal", "random"),
            "strategy must be 'temporal' or 'random'",
        )
        _require(
            0 < self.validation_share < 1, "validation_share must lie between 0 and 1"
        )
        _require(self.embargo_seconds >= 0, "embargo_seconds must not be negative")
        _require(self.max_train_rows >= 0, "max_train_rows must not be negative")


@dataclass(frozen=True)
class FeatureSettings:
    """Flags that enable each feature group, followed by the groups' parameters."""

    has_identity: bool = True
    email_domain: bool = True
    frequency_encoding: bool = True
    device_os: bool = True
    device_brand: bool = True
    match_flags: bool = True
    time_parts: bool = True
    cyclical: bool = True
    id_codes_encoding: bool = False
    card_aggregations: bool = True
    log_amount: bool = True
    is_round_amount: bool = True
    v_features: bool = True
    count_corr_filter: bool = True

    frequency_columns: tuple[str, ...] = (
        *EMAIL_COLUMNS,
        "DeviceInfo",
        "card1",
        "id_30",
        "id_31",
        "id_33",
    )
    card_keys: tuple[str, ...] = ("card1", "card2", "card3", "card5")
    # Aggregations of the amount column, or a mapping of column names to their aggregations.
    card_statistics: tuple[str, ...] | dict[str, list[str]] = (
        "mean",
        "std",
        "max",
        "count",
    )
    min_variance: float = 0.01
    max_v_correlation: float = 0.95
    max_count_correlation: float = 0.99
    missing_number: float = float(MISSING_NUMBER)
    missing_text: str = MISSING_TEXT
    extra_columns: tuple[str, ...] = ()
    excluded_columns: tuple[str, ...] = ()


@dataclass(frozen=True)
class ModelSettings:
    """Tree ensemble hyperparameters. ``class_weight`` is the weight of a fraud row, ``"ratio"`` or ``"balanced"``."""

    kind: str = "boosted"
    trees: int = 1000
    learning_rate: float = 0.05
    max_depth: int = 8
    min_leaf_rows: int = 100
    row_share: float = 0.8
    column_share: float = 0.8
    class_weight: float | str = 27.6
    max_bins: int = 32
    seed: int = 42

    def __post_init__(self) -> None:
        _require(
            self.kind in ("boosted", "forest"), "kind must be 'boosted' or 'forest'"
        )
        for name in ("trees", "max_depth", "min_leaf_rows"):
            _require(getattr(self, name) >= 1, f"{name} must be at least 1")
        for name in ("learning_rate", "row_share", "column_share"):
            _require(
                0 < getattr(self, name) <= 1, f"{name} must be above 0 and at most 1"
            )
        weight = self.class_weight
        _require(
            weight in ("ratio", "balanced") if isinstance(weight, str) else weight > 0,
            "class_weight must be a positive number, 'ratio' or 'balanced'",
        )


@dataclass(frozen=True)
class StoppingSettings:
    """Early stopping settings. A row limit of 0 evaluates the whole fold; other values use a fixed sample of that size.

    Only the validation metric triggers stopping. ``watch_train`` also records the train metric in the history.
    """

    enabled: bool = True
    patience: int = 100
    metric: str = "roc_auc"
    validation_rows: int = 0
    watch_train: bool = False
    train_rows: int = 0

    def __post_init__(self) -> None:
        _require(self.patience >= 1, "patience must be at least 1")
        _require(self.metric in RANK_METRICS, f"metric must be one of {RANK_METRICS}")


@dataclass(frozen=True)
class SearchSettings:
    """Settings for random hyperparameter search."""

    trials: int = 50
    time_limit_seconds: float = 3600.0
    metric: str = "roc_auc"
    seed: int = 42

    def __post_init__(self) -> None:
        _require(self.trials >= 3, "trials must be at least 3")
        _require(self.metric in RANK_METRICS, f"metric must be one of {RANK_METRICS}")


@dataclass(frozen=True)
class EvaluationSettings:
    """Evaluation report settings. By default, a false negative costs ten times as much as a false positive."""

    threshold: float = 0.5
    beta: float = 2.0
    grid_points: int = 100
    false_alarm_cost: float = 1.0
    miss_cost: float = 10.0
    top_percents: tuple[int, ...] = (1, 5)
    calibration_bins: int = 10
    segment_columns: tuple[str, ...] = ("ProductCD", "card4")
    min_segment_rows: int = 50
    resamples: int = 1000
    seed: int = 42

    def __post_init__(self) -> None:
        _require(0 <= self.threshold <= 1, "threshold must lie between 0 and 1")
        _require(self.grid_points >= 2, "grid_points must be at least 2")


@dataclass(frozen=True)
class QualityGateSettings:
    """Minimum metrics a run must reach to be registered. A minimum of 0 disables that check."""

    min_roc_auc: float = 0.83
    min_average_precision: float = 0.35


DISABLED_QUALITY_GATE = QualityGateSettings(min_roc_auc=0.0, min_average_precision=0.0)


@dataclass(frozen=True)
class Settings:
    """Top-level configuration for a training run."""

    model_name: str = "leafwise"
    experiment: str = "default"
    split: SplitSettings = SplitSettings()
    features: FeatureSettings = FeatureSettings()
    model: ModelSettings = ModelSettings()
    stopping: StoppingSettings = StoppingSettings()
    search: SearchSettings = SearchSettings()
    evaluation: EvaluationSettings = EvaluationSettings()
    gate: QualityGateSettings = QualityGateSettings()

    @property
    def stops_early(self) -> bool:
        """Whether early stopping applies. Always false for a random forest."""
        return self.model.kind == "boosted" and self.stopping.enabled

    def changed(self, **changes: Any) -> Settings:
        """Return a copy with the given values replaced, as in ``changed(model={"trees": 200})``."""
        return merged(self, changes)

    def as_params(self) -> dict[str, str]:
        """Flatten to string parameters for the tracker, with the model seed under ``seed`` so runs can be paired."""
        params = {
            f"{section}.{name}": value if isinstance(value, str) else json.dumps(value)
            for section in ("split", "features", "model", "stopping")
            for name, value in asdict(getattr(self, section)).items()
        }
        params["seed"] = params.pop("model.seed")
        return params


def merged(section: Section, changes: Mapping[str, Any]) -> Section:
    """Return a copy of ``section`` with nested ``changes`` applied. Unknown names or wrong types raise ``ValueError``."""
    annotations = {field.name: field.type for field in fields(section)}
    values = {}
    for name, value in changes.items():
        _require(
            name in annotations,
            f"unknown setting {name!r}; choose from {sorted(annotations)}",
        )
        current = getattr(section, name)
        if is_dataclass(current) and isinstance(value, Mapping):
            value = merged(current, value)
        elif isinstance(value, list):
            value = tuple(value)
        elif type(value) is int and "float" in annotations[name]:
            value = float(value)
        allowed_types = [
            type_name.partition("[")[0] for type_name in annotations[name].split(" | ")
        ]
        _require(
            type(value).__name__ in allowed_types,
            f"setting {name!r} takes {annotations[name]}",
        )
        values[name] = value
    return replace(section, **values)


def parse_assignment(assignment: str) -> tuple[str, Any]:
    """Parse ``name=value`` into a pair. The value is decoded as JSON, falling back to the raw string."""
    name, separator, raw_value = assignment.partition("=")
    _require(bool(separator), f"{assignment!r} is not of the form name=value")
    try:
        return name, json.loads(raw_value)
    except json.JSONDecodeError:
        return name, raw_value


def load_settings(
    toml_file: str | None = None,
    overrides: Iterable[str] = (),
    base: Settings = Settings(),
) -> Settings:
    """The ``base`` settings, then a TOML file, then overrides such as ``model.trees=200``."""
    settings = base
    if toml_file:
        with open(toml_file, "rb") as file:
            settings = merged(settings, tomllib.load(file))
    for key_path, override in map(parse_assignment, overrides):
        for name in reversed(key_path.split(".")):
            override = {name: override}
        settings = merged(settings, override)
    return settings

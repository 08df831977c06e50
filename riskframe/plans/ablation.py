"""Feature ablation: refit the same model with one feature group toggled at a time."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from riskframe.features.selection import declared_features
from riskframe.models.matrix import FoldMatrix, max_concurrent_fits_for_payments
from riskframe.operators.experiments import BASELINE, ablation_summary
from riskframe.operators.splits import train_and_validation
from riskframe.plans.ledger import FEATURES_TAG, FitLedger, counts, measures
from riskframe.plans.seed_experiment import SEEDS
from riskframe.plans.training import Project
from riskframe.schema import columns_with_prefix
from riskframe.session import memoize, map_concurrently
from riskframe.settings import RANK_METRICS, Settings
from riskframe.sources.results import write_result
from riskframe.sources.storage import create_local_dataframe
from riskframe.sources.tables import Payments
from riskframe.sources.tracker import Run

# Disabling one of these groups only drops columns, so the baseline matrix can be reused.
REMOVABLE_GROUPS = (
    "v_features",
    "cyclical",
    "log_amount",
    "card_aggregations",
    "frequency_encoding",
    "has_identity",
    "is_round_amount",
    "device_os",
    "device_brand",
)
FEATURE_GROUPS = (
    *REMOVABLE_GROUPS,
    "email_domain",
    "id_codes_encoding",
    "count_corr_filter",
)

RESULT_SCHEMA = (
    "variant string, seed int, n_features int, removed_columns array<string>, "
    "rounds int, val_auc double, val_ap double"
)


def feature_ablation(
    payments: Payments,
    project: Project,
    settings: Settings = Settings(),
    seeds: Sequence[int] = SEEDS,
    groups: Sequence[str] = FEATURE_GROUPS,
) -> DataFrame:
    """Fit the baseline and one variant per toggled feature group, for each seed.

    Fits use early stopping if configured. Each is logged with its scores on completion, so an interrupted study
    resumes with only the missing fits. The per-variant summary is written as CSV.
    """
    variants = {
        group: settings.changed(features={group: not getattr(settings.features, group)})
        for group in groups
    }
    variants = {BASELINE: settings} | variants
    ledger = FitLedger(project.tracker, payments)
    matrices = _lazy_variant_matrices(payments, variants)
    # Schedule variants that need their own matrix first, so all matrices are built concurrently.
    fits = list(
        product(seeds, sorted(variants, key=lambda name: name in REMOVABLE_GROUPS))
    )

    def fit_variant(seed_and_name: tuple[int, str]) -> Run:
        seed, name = seed_and_name
        return ledger.validated(
            matrices[name], variants[name].changed(model={"seed": seed}), name
        )

    runs = dict(
        zip(
            fits,
            map_concurrently(
                project.spark,
                fit_variant,
                fits,
                max_concurrent_fits_for_payments(payments),
            ),
        )
    )
    features = {
        name: set(run.tags[FEATURES_TAG].split(",")) for (_, name), run in runs.items()
    }
    rows = []
    for (seed, name), run in runs.items():
        metrics = *counts(run, "best_iteration"), *measures(run, *RANK_METRICS)
        rows.append(
            (
                name,
                seed,
                len(features[name]),
                sorted(features[BASELINE] - features[name]),
                *metrics,
            )
        )

    tracked_runs = project.tracker.runs().where(
        col("run_id").isin([run.run_id for run in runs.values()])
    )
    write_result(
        ablation_summary(tracked_runs, settings.experiment),
        f"{project.folder}/ablation_summary",
        "csv",
    )
    return create_local_dataframe(project.spark, rows, RESULT_SCHEMA)


def _lazy_variant_matrices(
    payments: Payments, variants: Mapping[str, Settings]
) -> dict[str, Callable[[], FoldMatrix]]:
    """Return a memoized callable per variant that builds its feature matrix on first use."""
    get_folds = memoize(
        partial(payments.transform, train_and_validation, variants[BASELINE].split)
    )

    def build_matrix(name: str) -> FoldMatrix:
        features = variants[name].features
        if name not in REMOVABLE_GROUPS or getattr(features, name):
            return FoldMatrix.of_folds(get_folds(), variants[name])
        baseline = matrices[BASELINE]()
        selected = {
            *declared_features(features),
            *(columns_with_prefix(baseline.names, "V") if features.v_features else ()),
        }
        return baseline.only(
            [feature for feature in baseline.names if feature in selected]
        )

    matrices = {name: memoize(partial(build_matrix, name)) for name in variants}
    return matrices

"""Define and write the exploratory data analysis tables for labelled payments."""

from __future__ import annotations

from pyspark.sql import DataFrame

from riskframe.operators import histograms, profiling, rates
from riskframe.operators.complete_cases import CompleteCases
from riskframe.schema import AMOUNT_COLUMN, EMAIL_COLUMNS, numbered_columns
from riskframe.session import run_concurrently, map_concurrently
from riskframe.sources.results import write_result
from riskframe.sources.storage import checkpoint, create_local_dataframe

LONG_TAILED_COUNTS = numbered_columns("C", (1, 2, 5, 6, 9, 11, 13, 14))
NEAR_BINARY_COUNTS = numbered_columns("C", (4, 7, 8, 10, 12))
WELL_POPULATED_DELAYS = numbered_columns("D", (1, 2, 3, 4, 5, 10, 11, 15))


def log_histograms(payments: DataFrame) -> DataFrame:
    """Compute per-class, log-scale histograms of the amount, ``C1`` and ``C2``."""
    return histograms.histogram_by_label(
        payments, {AMOUNT_COLUMN: "log10", "C1": "log1p", "C2": "log1p"}
    )


def trimmed_histograms(payments: DataFrame) -> DataFrame:
    """Compute per-class histograms of the count and delay columns below their 99th percentiles."""
    bins_by_group = {
        LONG_TAILED_COUNTS: 60,
        NEAR_BINARY_COUNTS: 10,
        WELL_POPULATED_DELAYS: 50,
    }
    bins = {
        name: n_bins for columns, n_bins in bins_by_group.items() for name in columns
    }
    return histograms.trimmed_histograms(payments, bins, joint=["C1", "C2"])


def top_devices_and_domains(payments: DataFrame) -> DataFrame:
    """Return the ten most frequent devices, payer domains and recipient domains."""
    return rates.top_values(
        payments, ["DeviceInfo", *EMAIL_COLUMNS], skip_blank=["DeviceInfo"]
    )


def category_rates(payments: DataFrame) -> DataFrame:
    """Compute fraud rates by product, card network, card type and device type, for values with over 200 rows."""
    return rates.rate_by_category(
        payments, ["ProductCD", "card4", "card6", "DeviceType"], min_rows=201
    )


def riskiest_domains(payments: DataFrame) -> DataFrame:
    """Return the ten payer and recipient domains with the highest fraud rates, excluding rare domains."""
    return rates.riskiest_values(payments, EMAIL_COLUMNS).withColumnRenamed(
        "category", "mail_domain"
    )


def count_level_rates(payments: DataFrame) -> DataFrame:
    """Compute fraud rates for the 0, 1, 2 and 3+ buckets of the near-binary count columns."""
    return rates.rate_by_capped_count(payments, NEAR_BINARY_COUNTS)


def decile_rates(payments: DataFrame) -> DataFrame:
    """Compute fraud rates by decile for the long-tailed count columns and the delay columns."""
    return rates.rate_by_tile(
        payments, LONG_TAILED_COUNTS + WELL_POPULATED_DELAYS
    ).withColumnRenamed("tile", "decile")


_DIRECT_SECTIONS = {
    "class_balance": profiling.class_balance,
    "histogram_by_label": log_histograms,
    "trimmed_histograms": trimmed_histograms,
    "top_values": top_devices_and_domains,
    "rate_by_category": category_rates,
    "riskiest_domains": riskiest_domains,
    "rate_by_os_family": rates.rate_by_os_family,
    "rate_by_time": rates.rate_by_time,
    "rate_by_capped_count": count_level_rates,
    "rate_by_decile": decile_rates,
}
_COMPLETE_CASE_SECTIONS = {
    "complete_case_correlation": CompleteCases.correlations,
    "target_correlation": CompleteCases.target_correlation,
    "collinear_pairs": CompleteCases.collinear_pairs,
    "standardize_columns": CompleteCases.z_scores,
    "pca_variance": CompleteCases.component_variances,
    "pca_projection": CompleteCases.projection,
}


def write_exploratory_report(payments: DataFrame, folder: str) -> DataFrame:
    """Write each section as a table in ``folder``, overwriting any previous report, and return their row counts.

    Most sections read only a few columns. The two wide scans, for null counts and moments, run once and are
    shared by the eight sections that depend on them.
    """
    spark = payments.sparkSession

    def write_sections(sections: dict, source: object) -> list[tuple[str, int]]:
        return map_concurrently(
            spark,
            lambda name: (
                name,
                write_result(sections[name](source), f"{folder}/{name}").count(),
            ),
            sections,
        )

    def write_wide_sections() -> list[tuple[str, int]]:
        profile = checkpoint(profiling.missing_profile(payments))
        null_shares = dict(profile.select("column_name", "null_share").collect())
        missingness_sections = {
            "missing_profile": lambda _: profile,
            "missing_patterns": lambda df: profiling.missing_patterns(
                df, profile=profile
            ),
        }
        missingness_counts, complete_case_counts = run_concurrently(
            spark,
            lambda: write_sections(missingness_sections, payments),
            lambda: write_sections(
                _COMPLETE_CASE_SECTIONS,
                CompleteCases.of(payments, null_shares=null_shares),
            ),
        )
        return missingness_counts + complete_case_counts

    wide_counts, direct_counts = run_concurrently(
        spark, write_wide_sections, lambda: write_sections(_DIRECT_SECTIONS, payments)
    )
    return create_local_dataframe(
        spark, wide_counts + direct_counts, "section string, n_rows bigint"
    )

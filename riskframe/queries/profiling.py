"""Exploratory analysis queries, available individually or as a full report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from riskframe.models.served import DEFAULT_MODEL
from riskframe.operators import moments, profiling, rates, sketches
from riskframe.operators.complete_cases import CompleteCases
from riskframe.operators.promotion import served_versions, split_counts
from riskframe.plans import exploration
from riskframe.schema import (
    KEY_COLUMN,
    LABEL_COLUMN,
    columns_with_prefix,
    numeric_columns,
)
from riskframe.sources.storage import new_scratch_path
from riskframe.sources.tables import read_labelled_payments, read_registry, read_table


def _read_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "train_transaction")


def _load_multi_pass_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_labelled_payments(spark, data_dir).joined(many_passes=True)


def _load_complete_cases(spark: SparkSession, data_dir: str) -> CompleteCases:
    return CompleteCases.of(_load_multi_pass_payments(spark, data_dir))


def exploratory_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all 18 exploratory analysis tables and return their sizes."""
    payments = _load_multi_pass_payments(spark, data_dir)
    return exploration.write_exploratory_report(
        payments, output or new_scratch_path(spark, "exploration")
    )


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all columns by null rate."""
    return profiling.missing_profile(_load_multi_pass_payments(spark, data_dir))


def missing_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing-value patterns across the 50 columns with the most nulls."""
    return profiling.missing_patterns(_load_multi_pass_payments(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the class distribution and the share of rows with identity data in each class."""
    return profiling.class_balance(read_labelled_payments(spark, data_dir).joined())


def approx_trim_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the approximate 99th percentile of each numeric column and count the values below it."""
    payments = _load_multi_pass_payments(spark, data_dir)
    return sketches.approx_trim_limits(
        payments, numeric_columns(payments, exclude=[KEY_COLUMN, LABEL_COLUMN])
    )


def column_catalog(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """List the columns a what-if request can override, with type, range or categories, and served-model importance."""
    versions, trees = read_registry(spark, data_dir)
    served = served_versions(versions.where(col("model_name") == model_name))
    importances = split_counts(trees.join(served, "model_id", "left_semi"))
    return profiling.column_catalog(
        _load_multi_pass_payments(spark, data_dir), importances
    )


def column_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for each string column, listing the options available to what-if requests."""
    return profiling.column_values(read_labelled_payments(spark, data_dir).joined())


def histogram_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log-scale histograms by class for the amount and two long-tailed count columns."""
    return exploration.log_histograms(_read_transactions(spark, data_dir))


def trimmed_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms by class for count and delay values below their column's exact 99th percentile."""
    return exploration.trimmed_histograms(_read_transactions(spark, data_dir))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent devices and email domains with their fraud rates."""
    return exploration.top_devices_and_domains(
        read_labelled_payments(spark, data_dir).joined()
    )


def rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by product, card network, card type and device type, excluding rare categories."""
    return exploration.category_rates(read_labelled_payments(spark, data_dir).joined())


def riskiest_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payer and recipient email domains with the highest fraud rates, excluding low-volume domains."""
    return exploration.riskiest_domains(_read_transactions(spark, data_dir))


def rate_by_os_family(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by operating system family."""
    return rates.rate_by_os_family(read_labelled_payments(spark, data_dir).joined())


def rate_by_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by hour of day and by day of week."""
    return rates.rate_by_time(_read_transactions(spark, data_dir))


def rate_by_capped_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate for the five near-binary count columns, bucketed as 0, 1, 2 and 3+."""
    return exploration.count_level_rates(_read_transactions(spark, data_dir))


def rate_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by decile for 16 count and delay columns with many tied values."""
    return exploration.decile_rates(_read_transactions(spark, data_dir))


def pairwise_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation of each pair of anonymized V columns over rows where both are non-null."""
    transactions = _read_transactions(spark, data_dir)
    return moments.pairwise_correlation(
        transactions, columns_with_prefix(transactions.columns, "V")
    )


def complete_case_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute correlations between well-populated numeric columns over rows where all of them are non-null."""
    return _load_complete_cases(spark, data_dir).correlations()


def target_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns most correlated with the fraud label and the correlations among the top columns."""
    return _load_complete_cases(spark, data_dir).target_correlation()


def collinear_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most strongly correlated column pairs, excluding exact duplicates."""
    return _load_complete_cases(spark, data_dir).collinear_pairs()


def standardize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize the well-populated numeric columns to z-scores, using complete cases only."""
    return _load_complete_cases(spark, data_dir).z_scores()


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the explained variance of the first ten principal components."""
    return _load_complete_cases(spark, data_dir).component_variances()


def pca_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project each complete-case payment onto the first two principal components."""
    return _load_complete_cases(spark, data_dir).projection()

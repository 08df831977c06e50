"""Queries for individual feature groups and the full feature matrix."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession

from riskframe.features import derived, selection
from riskframe.features.encoders import (
    GROUP_STATISTICS,
    CardStatistics,
    CardStatisticsModel,
    FrequencyEncoder,
    OrdinalEncoder,
    card_features,
)
from riskframe.features.imputation import TypeNarrower, NarrowingModel, sentinel_profile
from riskframe.features.pipeline import FeatureModel, FeaturePipeline
from riskframe.functions import sqltext
from riskframe.operators.splits import fold_conditions, fold_rows, train_and_validation
from riskframe.schema import (
    AMOUNT_COLUMN,
    FOLD_COLUMN,
    KEY_COLUMN,
    LABEL_COLUMN,
    TIME_COLUMN,
    TRAIN,
    numbered_columns,
    text_columns,
)
from riskframe.session import spread
from riskframe.settings import FeatureSettings, Settings
from riskframe.sources.results import write_result
from riskframe.sources.storage import (
    create_local_dataframe,
    get_or_create_folder,
    new_scratch_path,
)
from riskframe.sources.tables import (
    Payments,
    read_labelled_payments,
    read_table,
    table_path,
)
from riskframe.streaming.payments import FeatureStream, payment_stream

PROFILED_COLUMNS = (
    AMOUNT_COLUMN,
    "dist1",
    "dist2",
    *numbered_columns("C", range(1, 15)),
    *numbered_columns("D", range(1, 16)),
)


def _load_folds(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> Payments:
    return read_labelled_payments(spark, data_dir).transform(
        train_and_validation, settings.split
    )


def _derived(
    payments: DataFrame, *steps: Callable[[DataFrame], dict[str, Column]]
) -> DataFrame:
    return payments.select(
        KEY_COLUMN,
        *(
            column.alias(name)
            for step in steps
            for name, column in step(payments).items()
        ),
    )


def email_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each payment's email domains and flag whether they match."""
    return _derived(
        read_table(spark, data_dir, "train_transaction"), derived.email_features
    )


def device_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the operating system and device brand for each payment."""
    return _derived(
        read_labelled_payments(spark, data_dir).joined(), derived.device_features
    )


def match_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment's nine match columns with nulls filled."""
    return _derived(
        read_table(spark, data_dir, "train_transaction"), derived.match_flags
    )


def time_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each payment's hour and day features and their cyclical sine and cosine encodings."""
    return _derived(
        read_table(spark, data_dir, "train_transaction"),
        derived.time_parts,
        derived.cyclic_time,
    )


def amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the log amount and whole-number flag for both train and test payments."""

    def build_features(source: str) -> DataFrame:
        features = _derived(
            read_table(spark, data_dir, f"{source}_transaction"),
            derived.amount_features,
        )
        return features.selectExpr(f"'{source}' AS source", "*")

    return build_features("train").union(build_features("test"))


def impute_and_narrow(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Impute missing values, downcast column types, write the payments and profile the stored columns.

    The fitted types are saved in ``output`` and reused by later batches written to the same directory.
    """
    output = output or new_scratch_path(spark, "filled")
    payments = read_labelled_payments(spark, data_dir)
    state_path = get_or_create_folder(
        spark,
        output,
        "types",
        lambda path: TypeNarrower().fit(payments.joined(many_passes=True)).save(path),
    )
    imputed = NarrowingModel.load(state_path).transform(
        payments.transform(spread, KEY_COLUMN).joined()
    )
    return sentinel_profile(write_result(imputed, f"{output}/payments"))


def frequency_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency-encode seven high-cardinality columns using value counts from the train fold."""
    columns = FeatureSettings().frequency_columns
    folds = (
        _load_folds(spark, data_dir).joined().select(KEY_COLUMN, FOLD_COLUMN, *columns)
    )
    return (
        FrequencyEncoder(columns)
        .fit(fold_rows(folds, TRAIN))
        .transform(folds)
        .drop(*columns)
    )


def card_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean, standard deviation, maximum and count of train-fold amounts for each payment's card."""
    settings = FeatureSettings()
    input_columns = [TIME_COLUMN, AMOUNT_COLUMN, *settings.card_keys]
    folds = train_and_validation(
        read_table(spark, data_dir, "train_transaction").select(
            KEY_COLUMN, *input_columns
        )
    )
    statistics = CardStatistics(settings.card_keys, settings.card_statistics).fit(
        fold_rows(folds, TRAIN)
    )
    return statistics.transform(folds).drop(*input_columns)


def card_profiles(
    spark: SparkSession,
    data_dir: str,
    keys: Sequence[str] = FeatureSettings.card_keys,
    statistics: Mapping[str, Sequence[str]] | None = None,
    output: str | None = None,
) -> DataFrame:
    """Aggregate the train fold's amount, distance, count and time-delta columns by card and save as feature state.

    ``statistics`` overrides the default columns and statistics; omitted statistics are null. Pass the same mapping
    as the ``features.card_statistics`` setting to include the aggregates in the feature matrix.
    """
    statistics = statistics or dict.fromkeys(PROFILED_COLUMNS, tuple(GROUP_STATISTICS))
    output = output or new_scratch_path(spark, "card-profiles")
    transactions = read_table(spark, data_dir, "train_transaction")
    CardStatistics(keys, statistics).fit(
        transactions.where(fold_conditions(transactions)[TRAIN])
    ).save(output)
    feature_names = {source: name for name, source in card_features(statistics).items()}

    def build_profile_sql(column: str) -> str:
        count_expr, *statistic_exprs = (
            feature_names.get((statistic, column), "NULL")
            for statistic in GROUP_STATISTICS
        )
        fields = (
            f"double({expr}) AS {statistic}_value"
            for statistic, expr in zip([*GROUP_STATISTICS][1:], statistic_exprs)
        )
        return f"struct({sqltext.text(column)} AS column_name, bigint({count_expr}) AS n_values, {', '.join(fields)})"

    profiles_sql = sqltext.array(
        build_profile_sql(column)
        for column in statistics
        if column in transactions.columns
    )
    return CardStatisticsModel.load(output).cards.selectExpr(
        *keys, f"inline({profiles_sql})"
    )


def _encode_categories(folds: DataFrame, columns: Sequence[str]) -> DataFrame:
    folds = folds.selectExpr(KEY_COLUMN, FOLD_COLUMN, *columns)
    encoded = OrdinalEncoder(columns).fit(fold_rows(folds, TRAIN)).transform(folds)
    return encoded.selectExpr(
        KEY_COLUMN, FOLD_COLUMN, f"array({', '.join(columns)}) AS codes"
    )


def ordinal_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each payment's string columns as indices into the train fold's sorted vocabularies."""
    folds = _load_folds(spark, data_dir).joined()
    return _encode_categories(folds, text_columns(folds, exclude=[FOLD_COLUMN]))


def id_code_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each payment's numeric identity codes as nominal categories, indexed in lexicographic order."""
    folds = _load_folds(spark, data_dir)
    categorical_identity = folds.identity.withColumns(
        derived.codes_as_categories(folds.identity)
    )
    return _encode_categories(
        Payments(folds.transactions, categorical_identity).joined(),
        derived.ID_CODE_COLUMNS,
    )


def redundant_column_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify count and anonymised columns that are near-constant or near-duplicates in the train fold."""
    transactions = read_table(spark, data_dir, "train_transaction")
    train = transactions.where(fold_conditions(transactions)[TRAIN])
    return create_local_dataframe(
        spark, selection.check_redundancy(train), selection.SELECTION_RESULT_SCHEMA
    )


def select_features(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """List the feature matrix columns in order."""
    train = _load_folds(spark, data_dir, settings).transform(fold_rows, TRAIN)
    feature_names = FeaturePipeline(settings.features).feature_names(train)
    return create_local_dataframe(
        spark, enumerate(feature_names), "feature_position int, feature string"
    )


def _fit_feature_model(
    spark: SparkSession, data_dir: str, settings: Settings
) -> tuple[FeatureModel, Payments]:
    folds = _load_folds(spark, data_dir, settings)
    return (
        FeaturePipeline(settings.features).learn(folds.transform(fold_rows, TRAIN)),
        folds,
    )


def build_feature_matrix(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    output: str | None = None,
) -> DataFrame:
    """Build the numeric feature matrix for both folds. The state is fitted on train only and saved for reuse."""
    model, folds = _fit_feature_model(spark, data_dir, settings)
    model.save(output or new_scratch_path(spark, "feature-state"))
    return model.matrix(folds, [KEY_COLUMN, FOLD_COLUMN, LABEL_COLUMN])


def audit_features(
    spark: SparkSession, data_dir: str, settings: Settings = Settings()
) -> DataFrame:
    """Check the feature matrix for missing values, ID or label leakage, and undeclared or missing columns."""
    model, folds = _fit_feature_model(spark, data_dir, settings)
    declared = selection.declared_features(settings.features)
    return selection.audit_features(model.matrix(folds), model.names, declared)


def stream_features(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = Settings(),
    output: str | None = None,
) -> DataFrame:
    """Apply the saved feature state to a stream of new payments, fitting it first if ``output`` has none."""
    output = output or new_scratch_path(spark, "feature-stream")
    state_path = get_or_create_folder(
        spark,
        output,
        "state",
        lambda path: _fit_feature_model(spark, data_dir, settings)[0].save(path),
    )
    stream = FeatureStream(spark, state_path, output)
    identity = read_table(spark, data_dir, "test_identity")
    stream.start(
        payment_stream(table_path(data_dir, "test_transaction"), identity)
    ).awaitTermination()
    return stream.features.read()

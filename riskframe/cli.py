"""Command-line interface with one subcommand per job, plus ``query`` for the predefined queries."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from riskframe.models.artifact import RiskModel
from riskframe.models.raw_trees import RawTreeModels
from riskframe.models.served import DEFAULT_MODEL, ServedModels
from riskframe.plans import (
    ablation,
    comparison,
    evaluation,
    exploration,
    studies,
    training,
    tuning,
)
from riskframe.plans.calls import CALLS_SCHEMA
from riskframe.plans.layout_audit import audit_layouts
from riskframe.plans.monitoring import monitor_decay
from riskframe.plans.preparation import (
    merge_payment_files,
    prepare_folder,
    table_locations,
)
from riskframe.plans.publication import RunResults
from riskframe.plans.rebuild import rebuild
from riskframe.plans.sample import write_scoring_sample
from riskframe.plans.seed_experiment import SEEDS, run_seed_experiment
from riskframe.plans.submission import write_submission
from riskframe.plans.training import Project
from riskframe.queries import evaluation as evaluation_queries
from riskframe.queries import experiments, features, folds, ingest, profiling, scoring
from riskframe.queries import training as training_queries
from riskframe.schema import AMOUNT_COLUMN, KEY_COLUMN, LABEL_COLUMN
from riskframe.session import build_session
from riskframe.settings import Settings, load_settings, parse_assignment
from riskframe.sources import release_history
from riskframe.sources.deliveries import DATASETS, LINES_SCHEMA, Delivery
from riskframe.sources.keyed import KeyedStore
from riskframe.sources.publishing import (
    Export,
    Release,
    current_release,
    publish,
    register,
)
from riskframe.sources.results import WRITE_OPTIONS, discover_tables, superseded
from riskframe.sources.storage import create_local_dataframe
from riskframe.sources.tables import (
    read_labelled_payments,
    new_payments,
    read_registry,
    read_table,
)
from riskframe.streaming.feed import FedStore, open_store
from riskframe.streaming.ingest import PaymentIngest
from riskframe.streaming.io import read_stream
from riskframe.streaming.payments import DecisionStream, payment_stream
from riskframe.streaming.service import ScoringService

Options = argparse.Namespace

_QUERY_MODULES = (
    ingest,
    folds,
    features,
    profiling,
    training_queries,
    evaluation_queries,
    experiments,
    scoring,
)

_ARGUMENTS = {
    "data": {"help": "folder with one <name>.parquet per table"},
    "source": {"help": "folder with the delivered CSV files"},
    "inbox": {"help": "folder in which Parquet files arrive"},
    "identity_inbox": {"help": "folder in which Parquet files of identity rows arrive"},
    "release": {"help": "folder of one release"},
    "table_name": {"help": "a table of the release"},
    "output": {"help": "folder for the results"},
    "project": {"help": "folder for the tracker, registry, models and reports"},
    "model": {"help": "folder of a saved model"},
    "table": {"help": "folder of a table that a job wrote"},
    "written": {
        "help": "folder that a job wrote, such as a project, a report or one table of them"
    },
    "database": {"help": "database of the session's catalog"},
    "store": {"help": "folder of the payment store"},
    "control": {"help": "tag of the control experiment"},
    "name": {"help": "a query's name; the command 'queries' lists them"},
    "--model": {
        "help": "folder of a saved model, in place of the registry's served version"
    },
    "--project": {
        "help": "serve the models trained in this project, in place of those in the data folder"
    },
    "--config": {"help": "TOML file with settings"},
    "--set": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "such as model.trees=200",
    },
    "--change": {
        "action": "append",
        "required": True,
        "metavar": "NAME=VALUE",
        "help": "a candidate's setting",
    },
    "--seeds": {"type": int, "nargs": "+", "default": SEEDS},
    "--leave-out": {
        "action": "append",
        "default": [],
        "metavar": "RUN_ID",
        "help": "a run that is not published",
    },
    "--database": {"help": "catalog database whose tables follow the release"},
    "--by-run": {
        "action": "store_true",
        "help": "write only the scores of new and changed runs",
    },
    "--dataset": {
        "choices": DATASETS,
        "help": "the dataset of all files, whatever their names",
    },
    "--format": {
        "choices": list(WRITE_OPTIONS),
        "help": "by default, that of each table",
    },
    "--option": {
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a parameter of the query",
    },
    "--save": {"help": "new folder for the result as Parquet"},
    "--size": {"type": int, "default": 5000},
    "--seed": {"type": int, "default": 42},
    "--experiment": {"help": "tag of one experiment; all by default"},
    "--candidate": {
        "action": "append",
        "default": [],
        "help": "tag of a candidate experiment; all by default",
    },
    "--variant": {
        "action": "append",
        "default": [],
        "metavar": "TAG=VARIANT",
        "help": "an experiment's variant",
    },
    "--explain": {
        "type": int,
        "default": 0,
        "metavar": "K",
        "help": "list the K largest Shapley contributions",
    },
    "--switch": {
        "metavar": "MODEL_NAME",
        "help": "serve this model's challenger from now on",
    },
    "--everything": {"action": "store_true", "help": "rewrite the large additions too"},
    "--follow": {
        "action": "store_true",
        "help": "keep running when the inbox is empty",
    },
}
_SETTINGS_FLAGS = ("--config", "--set")
_SERVING_FLAGS = ("--explain", "--switch", "--follow")


def available_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return all predefined queries, keyed by name."""
    return {
        name: func
        for module in _QUERY_MODULES
        for name, func in inspect.getmembers(module, inspect.isfunction)
        if func.__module__ == module.__name__ and not name.startswith("_")
    }


def _resolve_settings(options: Options, base: Settings = Settings()) -> Settings:
    return load_settings(options.config, options.set, base)


def _prepare(spark: SparkSession, options: Options) -> DataFrame:
    """Convert source CSV files to validated Parquet tables."""
    return _with_locations(
        prepare_folder(spark, options.source, options.output), options.output
    )


def _inspect(spark: SparkSession, options: Options) -> DataFrame:
    """Report missing, new and reordered columns and ragged rows in each source CSV file without converting it."""
    return audit_layouts(Delivery.from_folder(spark, options.source, options.dataset))


def _merge(spark: SparkSession, options: Options) -> DataFrame:
    """Merge labelled payment files with arbitrary names and schemas into one table with the declared types."""
    return _with_locations(
        merge_payment_files(spark, options.source, options.output), options.output
    )


def _with_locations(files_df: DataFrame, output_dir: str) -> DataFrame:
    spark = files_df.sparkSession
    locations_df = create_local_dataframe(
        spark,
        table_locations(spark, output_dir).items(),
        "dataset string, location string",
    )
    return files_df.join(broadcast(locations_df), "dataset", "left")


def _rebuild(spark: SparkSession, options: Options) -> DataFrame:
    """Prepare source files and train on them, reusing completed stages."""
    return rebuild(
        Delivery.from_folder(spark, options.source),
        options.output,
        _resolve_settings(options),
    )


def _explore(spark: SparkSession, options: Options) -> DataFrame:
    """Write the exploratory data analysis tables."""
    payments_df = read_labelled_payments(spark, options.data).joined(many_passes=True)
    return exploration.write_exploratory_report(payments_df, options.output)


def _with_project(
    job: Callable[..., DataFrame],
) -> Callable[[SparkSession, Options], DataFrame]:
    def run_job(spark: SparkSession, options: Options) -> DataFrame:
        return job(
            read_labelled_payments(spark, options.data),
            Project(spark, options.project),
            _resolve_settings(options),
        )

    run_job.__doc__ = job.__doc__
    return run_job


def _experiment(spark: SparkSession, options: Options) -> DataFrame:
    """Train control and candidate settings across several seeds and test whether the candidate performs better."""
    payments = read_labelled_payments(spark, options.data)
    control = _resolve_settings(options)
    candidate = load_settings(overrides=options.change, base=control)
    return run_seed_experiment(
        payments, Project(spark, options.project), control, candidate, options.seeds
    )


def _evaluate(spark: SparkSession, options: Options) -> DataFrame:
    """Write the full evaluation report for the served model or a saved model."""
    if options.model is None:
        return evaluation_queries.evaluate_served_model(
            spark, options.data, _resolve_settings(options), options.output
        )
    payments = read_labelled_payments(spark, options.data)
    model = RiskModel.load(options.model)
    run_id = options.model.rstrip("/").rpartition("/")[2]
    return evaluation.evaluate_artifact(
        payments, model, run_id, options.output, _resolve_settings(options)
    )


def _sample(spark: SparkSession, options: Options) -> DataFrame:
    """Write a stratified sample of validation rows with all columns."""
    sample_df = write_scoring_sample(
        read_labelled_payments(spark, options.data),
        options.output,
        options.size,
        options.seed,
    )
    return sample_df.groupBy(LABEL_COLUMN).count()


def _score(spark: SparkSession, options: Options) -> DataFrame:
    """Score or explain all new payments with a saved model."""
    model = RiskModel.load(options.model)
    payments = new_payments(spark, options.data)
    return (
        model.explain(payments, options.explain)
        if options.explain
        else model.score(payments)
    )


def _submit(spark: SparkSession, options: Options) -> DataFrame:
    """Score unlabelled source CSV files with the served model and write the completed submission."""
    models = RawTreeModels.served(*read_registry(spark, options.data), DEFAULT_MODEL)
    write_submission(
        Delivery.from_folder(spark, options.source),
        models,
        DEFAULT_MODEL,
        options.output,
    )
    return current_release(spark, options.output).locations()


def _load_registry(
    spark: SparkSession, options: Options
) -> tuple[DataFrame, Callable[[DataFrame], ServedModels]]:
    """Return the model versions and their loader from the project if given, otherwise from the data directory."""
    if options.project:
        project = Project(spark, options.project)
        return project.registry.versions(), project.load_versions
    versions_df, trees_df = read_registry(spark, options.data)
    return versions_df, partial(RawTreeModels.load, trees=trees_df)


def _monitor(spark: SparkSession, options: Options) -> DataFrame:
    """Compute weekly metrics for the served models and their challengers on labelled source CSV files."""
    tracker_dir = (
        Project(spark, options.project).tracker.folder
        if options.project
        else options.data
    )
    delivery = Delivery.from_folder(spark, options.source)
    runs_df = read_table(spark, tracker_dir, "runs")
    return monitor_decay(
        delivery, *_load_registry(spark, options), runs_df, options.output
    )


def _publish(spark: SparkSession, options: Options) -> DataFrame:
    """Publish a tracker's scores, reports and run table as plain Parquet, JSON and CSV."""
    results = RunResults.of(
        read_table(spark, options.data, "runs"),
        read_table(spark, options.data, "run_scores"),
    )
    return results.publish(
        options.output, options.leave_out, options.database, options.by_run
    ).locations()


def _changes(spark: SparkSession, options: Options) -> DataFrame:
    """List the rows added to or removed from a published table since a given release."""
    baseline = Release.open(spark, options.release)
    return release_history.changed_rows(
        baseline, current_release(spark, baseline.destination), options.table_name
    )


def _verify(spark: SparkSession, options: Options) -> DataFrame:
    """List the directories in a release whose files or rows differ from what was published."""
    return release_history.check_release_integrity(Release.open(spark, options.release))


def _restore(spark: SparkSession, options: Options) -> DataFrame:
    """Roll back to an earlier release without copying data."""
    restored_release = release_history.restore(Release.open(spark, options.release))
    if options.database:
        restored_release.register(options.database)
    return restored_release.locations()


def _export(spark: SparkSession, options: Options) -> DataFrame:
    """Export the current snapshot of every table in a job output directory as a new release of plain files."""
    tables = discover_tables(spark, options.written)
    exports = {
        name: Export(table.rows(), options.format or table.file_format)
        for name, table in tables.items()
    }
    return publish(spark, options.output, exports).locations()


def _register(spark: SparkSession, options: Options) -> DataFrame:
    """Register the current snapshot of every table in a job output directory in the catalog without copying data."""
    for name, table in discover_tables(spark, options.written).items():
        register(table, f"{options.database}.{name}")
    return spark.sql("SHOW TABLES IN IDENTIFIER(?)", [options.database])


def _compare_runs(spark: SparkSession, options: Options) -> DataFrame:
    """Write a tracker's run table, variant summary and seed ensembles."""
    return experiments.compare_runs(
        spark, options.data, options.experiment, options.output
    )


def _paired_test(spark: SparkSession, options: Options) -> DataFrame:
    """Test candidate experiments against a control, pairing runs by seed."""
    runs_df = read_table(spark, options.data, "runs")
    variants = dict(assignment.split("=", 1) for assignment in options.variant)
    return comparison.compare_with_control(
        runs_df, options.output, options.control, options.candidate, variants
    )


def _ingest_stream(spark: SparkSession, options: Options) -> DataFrame:
    """Validate and upsert a stream of raw input lines."""
    job = PaymentIngest(spark, options.output)
    job.start(
        read_stream(spark, options.inbox, LINES_SCHEMA), options.follow
    ).awaitTermination()
    return job.payments().select(KEY_COLUMN, "line_id", LABEL_COLUMN, AMOUNT_COLUMN)


def _score_stream(spark: SparkSession, options: Options) -> DataFrame:
    """Score a stream of raw payments with a saved model."""
    job = DecisionStream(spark, options.model, options.output)
    payments = payment_stream(
        options.inbox, read_table(spark, options.data, "test_identity")
    )
    job.start(payments, options.follow).awaitTermination()
    return job.decisions.read()


def _store_payments(spark: SparkSession, options: Options) -> DataFrame:
    """Add a data directory's new payments to the payment store. Safe while the scoring stream is running."""
    n_added = KeyedStore(spark, options.store).add(new_payments(spark, options.data))
    return create_local_dataframe(spark, [(n_added,)], "added_payments bigint")


def _feed_store(spark: SparkSession, options: Options) -> DataFrame:
    """Stream payments and identity rows into the scoring stream's payment store. Either may arrive first."""
    store = FedStore(spark, options.store)
    store.feed(options.inbox, options.identity_inbox, options.follow)
    row_counts = [
        sum(file.n_rows for file in table.files())
        for table in (store.transactions, store.identity)
    ]
    return create_local_dataframe(
        spark, [row_counts], "stored_payments bigint, stored_identities bigint"
    )


def _compact_store(spark: SparkSession, options: Options) -> DataFrame:
    """Compact the small files in a payment store. Safe while a scoring stream is reading it."""
    store = KeyedStore(spark, options.store)
    stats = len(store.files()), store.compact(options.everything), len(store.files())
    return create_local_dataframe(
        spark, [stats], "files_before bigint, rewritten_rows bigint, files_after bigint"
    )


def _answer_stream(spark: SparkSession, options: Options) -> DataFrame:
    """Process a stream of scoring requests with the served models."""
    store = open_store(spark, options.store)
    service = ScoringService(
        store, *_load_registry(spark, options), options.output, options.explain
    )
    if options.switch:
        service.switch(options.switch)
    service.start(
        read_stream(spark, options.inbox, CALLS_SCHEMA), options.follow
    ).awaitTermination()
    return service.answers.read()


def _superseded(spark: SparkSession, options: Options) -> DataFrame:
    """List the directories of an output table or store superseded by newer revisions, releases or compactions."""
    paths = superseded(
        spark, options.table
    ) + release_history.list_unreferenced_releases(spark, options.table)
    return create_local_dataframe(
        spark,
        zip(paths + KeyedStore(spark, options.table).superseded()),
        "folder string",
    )


def _query(spark: SparkSession, options: Options) -> DataFrame:
    """Run a predefined query."""
    query = available_queries()[options.name]
    query_kwargs = dict(map(parse_assignment, options.option))
    if settings_param := inspect.signature(query).parameters.get("settings"):
        query_kwargs["settings"] = _resolve_settings(options, settings_param.default)
    return query(spark, options.data, **query_kwargs)


_COMMANDS = {
    "prepare": (_prepare, "source", "output"),
    "inspect": (_inspect, "source", "--dataset"),
    "merge": (_merge, "source", "output"),
    "rebuild": (_rebuild, "source", "output", *_SETTINGS_FLAGS),
    "explore": (_explore, "data", "output"),
    "train": (
        _with_project(training.train_and_register),
        "data",
        "project",
        *_SETTINGS_FLAGS,
    ),
    "issue": (_with_project(training.issue_model), "data", "project", *_SETTINGS_FLAGS),
    "tune": (
        _with_project(tuning.tune_and_register),
        "data",
        "project",
        *_SETTINGS_FLAGS,
    ),
    "ablate": (
        _with_project(ablation.feature_ablation),
        "data",
        "project",
        *_SETTINGS_FLAGS,
    ),
    "learning-curve": (
        _with_project(studies.learning_curve),
        "data",
        "project",
        *_SETTINGS_FLAGS,
    ),
    "stability": (
        _with_project(studies.importance_stability),
        "data",
        "project",
        *_SETTINGS_FLAGS,
    ),
    "cross-validate": (
        _with_project(studies.cross_validate),
        "data",
        "project",
        *_SETTINGS_FLAGS,
    ),
    "split-gap": (
        _with_project(studies.split_strategy_gap),
        "data",
        "project",
        *_SETTINGS_FLAGS,
    ),
    "experiment": (
        _experiment,
        "data",
        "project",
        "--change",
        "--seeds",
        *_SETTINGS_FLAGS,
    ),
    "compare-models": (
        _with_project(studies.compare_model_families),
        "data",
        "project",
        *_SETTINGS_FLAGS,
    ),
    "evaluate": (_evaluate, "data", "output", "--model", *_SETTINGS_FLAGS),
    "sample": (_sample, "data", "output", "--size", "--seed"),
    "score": (_score, "data", "model", "--explain"),
    "submit": (_submit, "data", "source", "output"),
    "monitor": (_monitor, "data", "source", "output", "--project"),
    "publish": (_publish, "data", "output", "--leave-out", "--database", "--by-run"),
    "changes": (_changes, "release", "table_name"),
    "verify": (_verify, "release"),
    "restore": (_restore, "release", "--database"),
    "export": (_export, "written", "output", "--format"),
    "register": (_register, "written", "database"),
    "compare-runs": (_compare_runs, "data", "output", "--experiment"),
    "paired-test": (
        _paired_test,
        "data",
        "output",
        "control",
        "--candidate",
        "--variant",
    ),
    "ingest-stream": (_ingest_stream, "inbox", "output", "--follow"),
    "score-stream": (_score_stream, "data", "model", "inbox", "output", "--follow"),
    "store-payments": (_store_payments, "data", "store"),
    "feed-store": (_feed_store, "inbox", "identity_inbox", "store", "--follow"),
    "compact-store": (_compact_store, "store", "--everything"),
    "answer-stream": (
        _answer_stream,
        "data",
        "store",
        "inbox",
        "output",
        "--project",
        *_SERVING_FLAGS,
    ),
    "superseded": (_superseded, "table"),
    "query": (_query, "name", "data", "--option", *_SETTINGS_FLAGS),
}


def _docstring_summary(func: Callable) -> str:
    return func.__doc__.splitlines()[0]


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        "riskframe", description="Payment-risk analytics on Apache Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("queries", help="List the ready-made analyses.")
    for name, (job, *arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=_docstring_summary(job), description=_docstring_summary(job)
        )
        for arg_name in (*arg_names, "--save"):
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a subcommand and show or save its result."""
    parser = build_parser()
    options = parser.parse_args(argv)
    if options.command == "queries":
        for name, query in sorted(available_queries().items()):
            print(f"{name:28} {_docstring_summary(query)}")
        return
    if options.command == "query" and options.name not in available_queries():
        parser.error(f"unknown query {options.name!r}")
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("riskframe").setLevel(logging.INFO)
    result_df = _COMMANDS[options.command][0](
        SparkSession.getActiveSession() or build_session(), options
    )
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(
            50,
            truncate=False if {"location", "folder"} & set(result_df.columns) else 60,
        )

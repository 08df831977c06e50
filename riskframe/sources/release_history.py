"""Release history utilities: diff, integrity check, rollback and listing folders eligible for cleanup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from riskframe.functions.sqltext import ident
from riskframe.operators.joins import union_all
from riskframe.sources.parts import contents, data_files
from riskframe.sources.publishing import MANIFEST, Release, current_release, releases
from riskframe.sources.storage import (
    commit_document,
    create_local_dataframe,
    glob_paths,
    next_numbered_folder,
)

ROW_COUNT_DELTA_COLUMN = "copies_gained"


def changed_rows(old_release: Release, new_release: Release, name: str) -> DataFrame:
    """Return each distinct row of a table whose count differs between two releases.

    ``copies_gained`` holds the count delta, which is negative for removed rows. Parts that are identical in both
    releases are skipped, so the cost scales with the size of the change rather than the table. A column missing
    from one release is treated as null, and a missing table as empty.
    """
    sides = [
        (release, sign)
        for release, sign in ((old_release, -1), (new_release, 1))
        if name in release.manifest
    ]
    if not sides:
        raise KeyError(f"neither release has a table {name!r}")
    unchanged = set()
    if len(sides) == 2 and old_release.definition(name) == new_release.definition(name):
        old_parts, new_parts = (
            {(part.value, part.digest) for part in release.parts(name)}
            for release, _ in sides
        )
        unchanged = {value for value, _ in old_parts & new_parts}
    delta_df = union_all(
        [
            release.read(name, unchanged).withColumn(ROW_COUNT_DELTA_COLUMN, lit(sign))
            for release, sign in sides
        ]
    )
    columns = [
        ident(column) for column in delta_df.columns if column != ROW_COUNT_DELTA_COLUMN
    ]
    return (
        delta_df.groupBy(*columns)
        .agg(F.sum(ROW_COUNT_DELTA_COLUMN).alias(ROW_COUNT_DELTA_COLUMN))
        .where(col(ROW_COUNT_DELTA_COLUMN) != 0)
    )


def check_release_integrity(release: Release) -> DataFrame:
    """Return one row per ``location`` that no longer matches the manifest, or no rows if the release is intact.

    File mismatches are reported in ``problem`` as ``missing_files`` or ``extra_files``. Tables published in parts
    are also fully scanned, and a digest mismatch is reported as ``changed_rows``. An unreadable file raises an error.
    """
    problems = _find_file_problems(release)
    for name, entry in release.manifest.items():
        parts, invalid_locations = release.parts(name), {
            location for _, location, _ in problems
        }
        if parts_to_check := [
            part for part in parts if part.location not in invalid_locations
        ]:
            df = release.read(
                name,
                {part.value for part in parts if part.location in invalid_locations},
            )
            digests = {
                value: content.digest
                for value, content in contents(df, entry["by"]).items()
            }
            problems += [
                (name, part.location, "changed_rows")
                for part in parts_to_check
                if digests.get(part.value) != part.digest
            ]
    return create_local_dataframe(
        release.spark, problems, "table_name string, location string, problem string"
    )


def _find_file_problems(release: Release) -> list[tuple[str, str, str]]:
    problems = []
    for name in release.manifest:
        for location, expected_files in release.folders(name).items():
            if (actual_files := set(data_files(release.spark, location))) != set(
                expected_files
            ):
                problems.append(
                    (
                        name,
                        location,
                        (
                            "missing_files"
                            if set(expected_files) - actual_files
                            else "extra_files"
                        ),
                    )
                )
    return problems


def restore(release: Release) -> Release:
    """Roll back to an earlier release by publishing a new one that references its files. No data is copied."""
    if problems := _find_file_problems(release):
        raise FileNotFoundError(
            f"cannot restore {release.folder}: the files in {problems[0][1]} have changed"
        )
    folder = next_numbered_folder(release.spark, release.destination, "release-")
    commit_document(release.spark, f"{folder}/{MANIFEST}", release.manifest)
    return Release(release.spark, folder, release.manifest)


def list_unreferenced_releases(spark: SparkSession, destination: str) -> list[str]:
    """List folders of earlier releases that the current release does not reference. Deletion is left to the caller."""
    previous_releases = releases(spark, destination)[:-1]
    if not previous_releases:
        return []
    current = current_release(spark, destination)
    referenced = {
        location for name in current.manifest for location in current.folders(name)
    }
    ancestors = {
        location.rsplit("/", depth)[0] for location in referenced for depth in (1, 2)
    }

    def find_unreferenced(folder: str) -> list[str]:
        if folder not in ancestors:
            return [] if folder in referenced else [folder]
        names = sorted(
            path.rpartition("/")[2] for path in glob_paths(spark, f"{folder}/[!_.]*")
        )
        return [
            path
            for name in names
            if name != MANIFEST
            for path in find_unreferenced(f"{folder}/{name}")
        ]

    return [path for folder in previous_releases for path in find_unreferenced(folder)]

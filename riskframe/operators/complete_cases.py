"""Complete-case analysis of numeric columns with low null rates: correlations, z-scores and PCA."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, row_number

from riskframe.functions import sqltext
from riskframe.functions.sqltext import ident, number
from riskframe.operators.moments import Moments, moments
from riskframe.operators.profiling import missing_profile
from riskframe.schema import KEY_COLUMN, LABEL_COLUMN, numeric_columns
from riskframe.sources.storage import create_local_dataframe


@dataclass(frozen=True)
class CompleteCases:
    """Rows with no nulls in the selected numeric columns, and the column moments over those rows.

    Building an instance takes two scans. Each analysis is then derived from the moments or is a simple projection.
    """

    rows: DataFrame
    moments: Moments
    label: str

    @classmethod
    def of(
        cls,
        df: DataFrame,
        max_null_share: float = 0.2,
        label: str = LABEL_COLUMN,
        null_shares: Mapping[str, float | None] | None = None,
    ) -> CompleteCases:
        """Build from the numeric columns with a null rate below ``max_null_share``, excluding the id.

        Pass precomputed ``null_shares`` to avoid a scan.
        """
        numeric_cols = numeric_columns(df, exclude=[KEY_COLUMN])
        if null_shares is None:
            null_shares = dict(
                missing_profile(df, numeric_cols)
                .select("column_name", "null_share")
                .collect()
            )
        columns = [
            name for name in numeric_cols if (null_shares[name] or 0) < max_null_share
        ]
        complete_df = df.selectExpr(*map(ident, [KEY_COLUMN, *columns])).dropna(
            subset=list(map(ident, columns))
        )
        return cls(complete_df, moments(complete_df, columns), label)

    def correlations(self) -> DataFrame:
        """Return Pearson's ``r`` for every pair of columns, in schema order."""
        return self.moments.pairs(self.rows.sparkSession).drop(
            "position_a", "position_b"
        )

    def collinear_pairs(self, threshold: float = 0.9, top: int = 10) -> DataFrame:
        """Return the ``top`` pairs with absolute correlation above ``threshold``, excluding perfect correlations."""
        abs_r = F.round(F.abs("r"), 9)
        order = [abs_r.desc(), "position_a", "position_b"]
        pairs = self.moments.pairs(self.rows.sparkSession).where(
            (abs_r > threshold) & (abs_r < 1)
        )
        rank = row_number().over(Window.orderBy(*order)).alias("place")
        return (
            pairs.orderBy(*order).limit(top).select(rank, "column_a", "column_b", "r")
        )

    def target_correlation(self, top: int = 25, n_peers: int = 15) -> DataFrame:
        """Rank columns by their absolute correlation with the label.

        The top ``n_peers`` predictors also list their pairwise correlations in ``peer_r``. The label ranks
        first even if it is constant. The result is empty if there are fewer than two complete rows.
        """
        names, r = self.moments.columns, self.moments.r
        target = names.index(self.label)
        predictors = [i for i in np.flatnonzero(~np.isnan(r[target])) if i != target]
        predictors.sort(key=lambda i: (-round(abs(r[target, i]), 9), i))
        ranked = (
            [target, *predictors][:top]
            if predictors or len(self.rows.select().take(2)) == 2
            else []
        )
        peers = ranked[1 : n_peers + 1]
        rows = [
            (
                rank,
                names[i],
                1.0 if i == target else r[target, i],
                r[i, peers].tolist() if i in peers else None,
            )
            for rank, i in enumerate(ranked, start=1)
        ]
        schema = "place int, column_name string, r double, peer_r array<double>"
        return create_local_dataframe(self.rows.sparkSession, rows, schema)

    def z_scores(self) -> DataFrame:
        """Standardize the predictors to mean 0 and sample standard deviation 1, excluding constant columns."""
        scores_sql = sqltext.array(
            self._weighted_z_scores(np.ones(len(self._predictors)))
        )
        return self._per_row(f"CAST({scores_sql} AS ARRAY<DOUBLE>) AS z_scores")

    def component_variances(self, top: int = 10) -> DataFrame:
        """Return the explained variance of the first ``top`` principal components of the z-scores."""
        eigenvalues, _ = self._components()
        k = len(eigenvalues)
        cumulative = eigenvalues.cumsum()
        rows = [
            (i + 1, eigenvalues[i], eigenvalues[i] / k, cumulative[i] / k, k)
            for i in range(min(top, k))
        ]
        schema = "component int, eigenvalue double, variance_share double, cumulative_share double, n_columns int"
        return create_local_dataframe(self.rows.sparkSession, rows, schema)

    def projection(self, n_components: int = 2) -> DataFrame:
        """Project each row onto the first ``n_components`` principal components, as ``pc1``, ``pc2``, etc."""
        _, eigenvectors = self._components()
        pc_exprs = [
            sqltext.total(self._weighted_z_scores(vector))
            for vector in eigenvectors[:n_components]
        ]
        pc_exprs += ["double(NULL)"] * (n_components - len(pc_exprs))
        return self._per_row(
            *(f"{expr} AS pc{i}" for i, expr in enumerate(pc_exprs, start=1))
        )

    @property
    def _predictors(self) -> list[int]:
        columns = self.moments.columns
        variance = self.moments.variance
        return [
            i
            for i, name in enumerate(columns)
            if name != self.label and variance[i] > 0
        ]

    def _components(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the correlation matrix's eigenvalues (descending) and eigenvectors (flipped to a sum >= 0)."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.moments.r[np.ix_(self._predictors, self._predictors)]
        )
        eigenvectors = eigenvectors * np.where(eigenvectors.sum(axis=0) < 0, -1, 1)
        return np.maximum(eigenvalues[::-1], 0), eigenvectors.T[::-1]

    def _weighted_z_scores(self, weights: np.ndarray) -> list[str]:
        columns = self.moments.columns
        mean = self.moments.mean
        stddev = np.sqrt(self.moments.variance)
        return [
            f"(double({ident(columns[i])}) - {number(mean[i])}) * {number(weight / stddev[i])}"
            for i, weight in zip(self._predictors, weights)
        ]

    def _per_row(self, *expressions: str) -> DataFrame:
        has_stddev = bool(self.moments.n.max() >= 2)
        return self.rows.where(lit(has_stddev)).selectExpr(
            ident(KEY_COLUMN), ident(self.label), *expressions
        )

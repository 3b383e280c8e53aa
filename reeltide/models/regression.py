"""Multiple linear regression of ratings on vote count, popularity and release year."""

from __future__ import annotations

from itertools import combinations_with_replacement

from pyspark.sql import DataFrame

from reeltide.functions.numbers import varies
from reeltide.models.features import with_log_popularity

RATING_TERMS = {
    "log_votes": "ln(vote_count)",
    "log_popularity": "score",
    "release_decades": "(year(release_date) - 2000) / 10D",
}

# Terms whose correlation matrix has a determinant below this are collinear up to rounding error.
_SINGULARITY_TOLERANCE = 1e-12


def rating_regression(facts_df: DataFrame, movies_df: DataFrame) -> DataFrame:
    """Return the least-squares coefficient of each term, or all nulls if the solution is not unique."""
    rated_df = with_log_popularity(facts_df).filter(
        "vote_average IS NOT NULL AND vote_count >= 1"
    )
    train_df = rated_df.join(movies_df.filter("release_date IS NOT NULL"), "movie_id")
    return fit_least_squares(
        train_df, "double(vote_average)", RATING_TERMS
    ).withColumnRenamed("row_count", "fact_count")


def fit_least_squares(
    df: DataFrame, target_expr: str, terms: dict[str, str]
) -> DataFrame:
    """Fit an intercept and a small number of named terms in one pass, using their covariances.

    MLlib is not used because it would silently return one of the many solutions of a singular system.
    """
    names = list(terms)
    columns = [*names, "target"]

    def cov_col(a: str, b: str) -> str:
        return "cov_{}_{}".format(*sorted((a, b)))

    def build_cov_matrix(replaced_term: str | None = None) -> list[list[str]]:
        return [
            [cov_col(a, "target" if b == replaced_term else b) for b in names]
            for a in names
        ]

    values_df = df.selectExpr(
        f"{target_expr} AS target",
        *(f"{expr} AS {name}" for name, expr in terms.items()),
    )
    moments_df = values_df.selectExpr(
        "count(*) AS row_count",
        f"{' AND '.join(map(varies, names))} AS all_vary",
        *(f"avg({name}) AS mean_{name}" for name in columns),
        *(
            f"covar_pop({a}, {b}) AS {cov_col(a, b)}"
            for a, b in combinations_with_replacement(columns, 2)
        ),
    )
    determinant = _determinant(build_cov_matrix())
    is_invertible = f"all_vary AND {determinant} > {_SINGULARITY_TOLERANCE} * {' * '.join(cov_col(name, name) for name in names)}"
    # Solve for the slopes using Cramer's rule.
    slopes_df = moments_df.selectExpr(
        "*", f"if({is_invertible}, {determinant}, NULL) AS determinant"
    ).selectExpr(
        "*",
        *(
            f"{_determinant(build_cov_matrix(name))} / determinant AS {name}"
            for name in names
        ),
    )
    intercept_expr = " - ".join(
        ["mean_target", *(f"{name} * mean_{name}" for name in names)]
    )
    return (
        slopes_df.selectExpr("row_count", f"{intercept_expr} AS intercept", *names)
        .unpivot("row_count", ["intercept", *names], "term", "coefficient")
        .select("term", "coefficient", "row_count")
    )


def _determinant(matrix: list[list[str]]) -> str:
    first_row, *other_rows = matrix
    if not other_rows:
        return first_row[0]
    cofactors = (
        f"{'+-'[column % 2]} {cell} * {_determinant([row[:column] + row[column + 1 :] for row in other_rows])}"
        for column, cell in enumerate(first_row)
    )
    return f"({' '.join(cofactors)})"

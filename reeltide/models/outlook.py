"""Popularity forecasting and list exit prediction, backtested on the most recent dates.

Both models train only on dates before the test period, and a row's features never use future data.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reeltide.functions.dates import is_weekend
from reeltide.models.features import (
    EPSILON,
    LOG_POPULARITY_EXPR,
    with_log_popularity,
    with_features,
)
from reeltide.operators.reuse import checkpoint
from reeltide.reports.star import MOVIE_WINDOW, aggregate_by_date

TEST_DATES = 14

# Sample weights decay exponentially with a half-life of 180 snapshot dates.
_RECENCY_WEIGHT = "pow(0.5, dates_after / 180) AS weight"
# Prior scale of the forecast coefficients, used to set the ridge penalty.
_TYPICAL_COEFFICIENT = 0.5
# The score of the maximum popularity that a fact row can store.
_MAX_SCORE = "log1p(1e12)"
# Interest peaks on the release date and decays over about two weeks on either side.
_RELEASE_PROXIMITY = "exp(-abs(datediff({}, release_date)) / 14)"

_FORECAST_FEATURES = {
    "previous level": "previous.score",
    "last step": "previous.score - second_last",
    "distance from the recent mean": "previous.score - recent_mean",
    "rise above the recent low": "previous.score - recent_low",
    "earlier readings": "ln(reading_no - 1)",
    "just entered": "reading_no = 2",
    "weekend begins or ends": f"int({is_weekend('snapshot_date')}) - int({is_weekend('previous.snapshot_date')})",
    "release nears or recedes": " - ".join(
        map(_RELEASE_PROXIMITY.format, ["snapshot_date", "previous.snapshot_date"])
    ),
}

_EXIT_FEATURES = {
    "lead over the day's mean": "last_score - day_score",
    "its square": "pow(last_score - day_score, 2)",
    "last step": "score - previous_score",
    "days listed": "ln(days_listed)",
    "first appearance": "days_listed = 1",
    "listed the date before": "stayed",
    "size of the day's list": "ln(fact_count)",
    "close to release": "abs(datediff(snapshot_date, release_date)) < 60",
}


def forecast_popularity(
    facts: DataFrame, movies: DataFrame, test_dates: int = TEST_DATES
) -> DataFrame:
    """Predict each movie's popularity on the most recent dates from its earlier observations.

    Fits a ridge regression to the change in log popularity. With no training data, the previous
    value is carried forward.
    """
    scored_df = with_log_popularity(facts)
    history_df = _enrich_facts(scored_df, movies).selectExpr(
        "*",
        f"lag(struct(snapshot_date, popularity, score)) OVER ({MOVIE_WINDOW}) AS previous",
        f"lag(score, 2) OVER ({MOVIE_WINDOW}) AS second_last",
        f"avg(score) OVER ({MOVIE_WINDOW} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS recent_mean",
        f"min(score) OVER ({MOVIE_WINDOW} ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS recent_low",
        f"row_number() OVER ({MOVIE_WINDOW}) AS reading_no",
    )
    output_cols = ["movie_id", "snapshot_date", "popularity", "previous_popularity"]
    examples_df = checkpoint(
        with_features(
            history_df.filter("previous IS NOT NULL"), _FORECAST_FEATURES.values()
        )
        .selectExpr(
            "*",
            "previous.popularity AS previous_popularity",
            "score - previous.score AS label",
        )
        .selectExpr(*output_cols, "dates_after", "features", "label", _RECENCY_WEIGHT)
    )
    train_df = examples_df.filter(f"dates_after >= {test_dates}")
    test_df = examples_df.filter(f"dates_after < {test_dates}")

    label_stats = _summarize_labels(train_df)
    if label_stats.spread > EPSILON:
        # The penalty shrinks as the training set grows. MLlib divides it by the labels' standard deviation.
        penalty = (label_stats.spread / _TYPICAL_COEFFICIENT) ** 2 / label_stats.size
        ridge = LinearRegression(
            regParam=penalty * label_stats.spread,
            standardization=False,
            solver="normal",
            weightCol="weight",
        )
        predictions_df = ridge.fit(train_df).transform(test_df)
    else:
        predictions_df = test_df.withColumn(
            "prediction", F.lit(label_stats.mean if label_stats.size else 0.0)
        )
    score_expr = f"least(greatest(log1p(double(previous_popularity)) + prediction, 0D), {_MAX_SCORE})"
    return predictions_df.selectExpr(
        *output_cols, f"expm1({score_expr}) AS predicted_popularity"
    )


def predict_list_exits(
    facts: DataFrame, movies: DataFrame, test_dates: int = TEST_DATES
) -> DataFrame:
    """Estimate the probability that a listed movie is absent from the next snapshot, by logistic regression.

    The test period ends just before the latest date, whose labels are not yet known.
    """
    history_df = _enrich_facts(
        facts.selectExpr("*", f"{LOG_POPULARITY_EXPR} AS score"),
        movies,
        "avg(score) AS day_score",
    ).selectExpr(
        "*",
        f"lead(dates_after) OVER ({MOVIE_WINDOW}) IS DISTINCT FROM dates_after - 1 AS left_list",
        f"lag(dates_after) OVER ({MOVIE_WINDOW}) = dates_after + 1 AS stayed",
        f"last(score, true) OVER ({MOVIE_WINDOW} ROWS UNBOUNDED PRECEDING) AS last_score",
        f"lag(score) OVER ({MOVIE_WINDOW}) AS previous_score",
        f"row_number() OVER ({MOVIE_WINDOW}) AS days_listed",
    )
    output_cols = ["movie_id", "snapshot_date", "left_list"]
    examples_df = checkpoint(
        with_features(history_df, _EXIT_FEATURES.values()).selectExpr(
            *output_cols,
            "dates_after",
            "features",
            "double(left_list) AS label",
            _RECENCY_WEIGHT,
        )
    )
    train_df = examples_df.filter(f"dates_after > {test_dates}")
    test_df = examples_df.filter(f"dates_after BETWEEN 1 AND {test_dates}")

    label_stats = _summarize_labels(train_df)
    if label_stats.spread <= EPSILON:
        return test_df.select(
            *output_cols,
            F.lit(label_stats.mean if label_stats.size else 0.5).alias(
                "exit_probability"
            ),
        )
    model = LogisticRegression(
        regParam=1e-3, maxIter=30, tol=1e-4, weightCol="weight"
    ).fit(train_df)
    return model.transform(test_df).select(
        *output_cols, vector_to_array("probability")[1].alias("exit_probability")
    )


def _enrich_facts(
    facts: DataFrame, movies: DataFrame, *daily_agg_exprs: str
) -> DataFrame:
    """Join facts with their date's index and aggregates, and with the movie's release date if available."""
    enriched_df = facts.join(
        aggregate_by_date(facts, *daily_agg_exprs), "snapshot_date"
    )
    return enriched_df.join(
        movies.select("movie_id", "release_date"), "movie_id", "left"
    )


def _summarize_labels(examples_df: DataFrame) -> Row:
    return examples_df.selectExpr(
        "sum(weight) AS size",
        "avg(label) AS mean",
        "coalesce(stddev_pop(label), 0) AS spread",
    ).first()

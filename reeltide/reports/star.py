"""Star schema views and fact transformations shared across reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltide.functions.dates import is_weekend, iso_weekday
from reeltide.operators.reuse import broadcast_if_small
from reeltide.schemas import GENRE, MOVIE_DAILY_STAT
from reeltide.sources.folder import StarSchema

MOVIE_WINDOW = "PARTITION BY movie_id ORDER BY snapshot_date"

# Reporting view SQL. Each placeholder is a silver table, supplied as a table name or a DataFrame.
VIEWS = {
    "dim_movie": "SELECT * FROM {movie}",
    "dim_genre": f"SELECT {', '.join(GENRE.columns)} FROM {{genre}}",
    "dim_date": f"""
        SELECT date, {iso_weekday("date")} AS day_of_week, month(date) AS month, year(date) AS year,
               {is_weekend("date")} AS is_weekend
        FROM (SELECT DISTINCT snapshot_date AS date FROM {{movie_daily_stat}})
    """,
    "fact_movie_snapshot": f"SELECT {', '.join(MOVIE_DAILY_STAT.columns)} FROM {{movie_daily_stat}}",
    # `collect_list` skips nulls, so append one null per unknown genre.
    "movie_with_genres": """
        SELECT movie_id, title, release_date, coalesce(names, array(string(NULL))) AS genres
        FROM {movie} LEFT JOIN (
            SELECT movie_id, concat(
                sort_array(collect_list(genre_name)),
                array_repeat(string(NULL), int(count_if(genre_name IS NULL)))
            ) AS names
            FROM {movie_genre} LEFT JOIN {genre} USING (genre_id)
            GROUP BY movie_id
        ) USING (movie_id)
    """,
}


def view(name: str, **tables: DataFrame) -> DataFrame:
    """Build a reporting view from DataFrames keyed by table name."""
    spark = next(iter(tables.values())).sparkSession
    return spark.sql(VIEWS[name], **tables)


def apply_reporting_views(star: StarSchema) -> StarSchema:
    """Apply the reporting views to the star schema. The movie-genre bridge has no view and is unchanged."""
    return StarSchema(
        view("dim_genre", genre=star.genres),
        view("dim_movie", movie=star.movies),
        star.links,
        view("fact_movie_snapshot", movie_daily_stat=star.facts),
    )


def filter_known_movies(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Keep rows whose `movie_id` is in `movies`. Prefer joining attributes later, after sorting and limiting."""
    return df.join(movies, "movie_id", "left_semi")


def with_title(df: DataFrame, movies: DataFrame) -> DataFrame:
    """Add `title` after `movie_id`, dropping rows with no matching movie."""
    other_cols = [name for name in df.columns if name != "movie_id"]
    return df.join(movies.select("movie_id", "title"), "movie_id").select(
        "movie_id", "title", *other_cols
    )


def filter_latest_date(df: DataFrame, facts: DataFrame) -> DataFrame:
    """Filter to the latest snapshot date in `facts`. Unlike a join, the scalar subquery prunes partitions."""
    return df.filter(
        F.col("snapshot_date") == facts.selectExpr("max(snapshot_date)").scalar()
    )


def get_latest_facts(facts: DataFrame) -> DataFrame:
    """Return the latest fact for each movie, regardless of age, preserving null values."""
    columns = [name for name in facts.columns if name != "movie_id"]
    return facts.groupBy("movie_id").agg(
        *(F.expr(f"max_by({name}, snapshot_date) AS {name}") for name in columns)
    )


def get_movie_genre_names(links: DataFrame, genres: DataFrame) -> DataFrame:
    """Return one row per movie and genre name, where `link_count` counts the links that map to that name.

    Joining facts to this result instead of the bridge table lets a plain count give distinct movies.
    """
    # Repartition by movie so that this aggregation and the downstream join share one shuffle.
    named_links = links.join(genres, "genre_id").repartition("movie_id")
    return named_links.groupBy("movie_id", "genre_name").agg(
        F.expr("int(count(*)) AS link_count")
    )


def aggregate_by_date(facts: DataFrame, *agg_exprs: str) -> DataFrame:
    """Return one row per snapshot date with its `fact_count` and the number of later dates, `dates_after`.

    `agg_exprs` are additional aliased SQL aggregates to compute per date.
    """
    per_date = facts.groupBy("snapshot_date").agg(
        *map(F.expr, ["count(*) AS fact_count", *agg_exprs])
    )
    sorted_dates = per_date.selectExpr(
        "sort_array(collect_list(struct(*)), false) AS dates"
    )
    indexed_dates = sorted_dates.selectExpr("posexplode(dates) AS (dates_after, day)")
    return broadcast_if_small(indexed_dates.select("day.*", "dates_after"))


def count_genres_per_movie(links: DataFrame) -> DataFrame:
    """Count the distinct genres of each movie in the bridge table."""
    return links.groupBy("movie_id").agg(
        F.expr("bigint(size(collect_set(genre_id))) AS genre_count")
    )


def summarize_movies(star: StarSchema) -> DataFrame:
    """Return every movie with its genre count and aggregated facts."""
    fact_stats = star.facts.groupBy("movie_id").agg(
        F.expr("count(*) AS days_tracked"),
        F.expr("max(snapshot_date) AS last_date"),
        F.expr("sum(popularity) AS popularity_sum"),
    )
    return (
        star.movies.select("movie_id", "title", "release_date")
        .join(count_genres_per_movie(star.links), "movie_id", "left")
        .join(fact_stats, "movie_id", "left")
        .fillna(0, ["genre_count", "days_tracked"])
    )


def enrich_facts(star: StarSchema) -> DataFrame:
    """Add the movie's title, release date and sorted genre names (an empty array if none) to each fact."""
    movies = view(
        "movie_with_genres",
        movie=star.movies,
        movie_genre=star.links,
        genre=star.genres,
    )
    return star.facts.join(
        movies.withColumn("genres", F.array_compact("genres")), "movie_id"
    )

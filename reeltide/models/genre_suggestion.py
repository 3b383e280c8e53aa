"""Genre prediction from overview text, for movies that have no genre and so are missing from genre reports."""

from __future__ import annotations

from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import ElementwiseProduct, HashingTF, StringIndexer
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reeltide.functions.numbers import literal_array
from reeltide.operators.reuse import checkpoint

# One in this many labeled movies is held out of training for evaluation.
HOLD_OUT_EVERY = 5

# Number of hash buckets. Feature hashing covers every word without collecting a vocabulary.
NUM_HASH_FEATURES = 1 << 16
# Additive smoothing per bucket. It is small because most buckets are empty for any one genre.
SMOOTHING = 0.05

# Tokenize the full overview into lowercase words. The empty token gives overviews with no words a feature.
_WORDS_EXPR = (
    r"array_append(regexp_extract_all(lower(overview), r'[\p{L}\p{M}\p{N}]+', 0), '')"
)


def suggest_genres(movies_df: DataFrame, movie_genres_df: DataFrame) -> DataFrame:
    """Predict the most likely genre for each unlabeled or held-out movie that has an overview.

    Trains a naive Bayes model on word counts, with one example per (movie, genre) pair of the other movies.
    """
    genre_ids_df = movie_genres_df.groupBy("movie_id").agg(
        F.expr("collect_set(genre_id) AS genre_ids")
    )
    tokenized_df = checkpoint(
        movies_df.filter("overview <> ''")
        .join(genre_ids_df, "movie_id", "left")
        .selectExpr(
            "movie_id",
            "genre_ids",
            f"{_WORDS_EXPR} AS words",
            f"genre_ids IS NOT NULL AND movie_id % {HOLD_OUT_EVERY} = 0 AS is_held_out",
        )
    )
    inference_df = tokenized_df.filter("is_held_out OR genre_ids IS NULL")
    train_df = tokenized_df.filter("NOT is_held_out AND genre_ids IS NOT NULL")
    if train_df.isEmpty():
        return inference_df.selectExpr(
            "movie_id", "is_held_out", "bigint(NULL) AS suggested_genre_id"
        )

    hashing_tf = HashingTF(
        inputCol="words", outputCol="features", numFeatures=NUM_HASH_FEATURES
    )
    examples_df = hashing_tf.transform(train_df).selectExpr(
        "features", "explode(genre_ids) AS genre_id"
    )
    label_indexer = StringIndexer(inputCol="genre_id", outputCol="label").fit(
        examples_df
    )
    model = NaiveBayes(smoothing=SMOOTHING).fit(label_indexer.transform(examples_df))

    # Mask words unseen in training: they carry no signal but would favor the genre with the fewest words.
    seen_mask = (
        examples_df.select(Summarizer.max(F.col("features")))
        .first()[0]
        .toArray()
        .clip(max=1)
    )
    feature_masker = ElementwiseProduct(
        scalingVec=seen_mask, inputCol="all", outputCol="features"
    )
    term_counts_df = hashing_tf.transform(inference_df).withColumnRenamed(
        "features", "all"
    )

    genre_id_expr = f"{literal_array(label_indexer.labels, 'bigint')}[int(prediction)]"
    predictions_df = model.transform(feature_masker.transform(term_counts_df))
    return predictions_df.selectExpr(
        "movie_id", "is_held_out", f"{genre_id_expr} AS suggested_genre_id"
    )

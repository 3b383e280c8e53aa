"""Five-stage pipeline that turns raw documents into packed training sequences.

    spark-submit corpus_pipeline.py TABLE_FOLDER OUTPUT_FOLDER

Each stage takes a Spark session, the previous stage's output and the table directory. All but the last
return `DOCUMENT_COLUMNS` and drop any other input columns. Every stage accepts empty input.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltide.llm.columns import strip_whitespace
from reeltide.llm.decontamination import drop_contaminated
from reeltide.llm.jaccard import drop_near_duplicates
from reeltide.llm.language_id import drop_unidentified
from reeltide.llm.language_model import LanguageModel
from reeltide.llm.line_dedup import drop_repeated_lines
from reeltide.llm.packing import chunk_documents, pack_pieces
from reeltide.llm.queries import packing_vocabulary, read_table
from reeltide.llm.tables import materialize
from reeltide.session import build_session

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that cannot be confidently classified as one of the corpus's labelled languages.

    Texts that are null, empty or contain no letters are dropped. Rows with a null `lang` or `source` are
    classified like any other, and no values are modified. If the corpus has no labels to train on,
    all rows are kept.
    """
    docs = docs.select(*DOCUMENT_COLUMNS)
    model = LanguageModel.fit(docs)
    return (
        drop_unidentified(docs, model, host=F.col("source"))
        if model.languages
        else docs
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that occur in at least ten documents and recompute `n_chars`.

    A document is dropped if removing lines leaves only whitespace. Null text becomes an empty string.
    Duplicate rows are kept but count as one document.
    """
    cleaned_df = drop_repeated_lines(docs.select(*DOCUMENT_COLUMNS))
    is_blank_after_dedup = (F.col("n_dropped") > 0) & (
        strip_whitespace(F.col("text")) == ""
    )
    return (
        cleaned_df.filter(~is_blank_after_dedup)
        .withColumn("n_chars", F.length("text").cast("long"))
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster.

    Documents match at a Jaccard similarity threshold of 80 percent over five-word shingles. Duplicate rows
    are treated like any other duplicates. Null and empty texts never match and are kept.
    """
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows that contain at least 80 percent of the five-word shingles of any item in the `benchmark` table.

    Null and empty texts are kept. Duplicate rows are either all kept or all dropped.
    """
    return drop_contaminated(
        docs.select(*DOCUMENT_COLUMNS), read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk with its token `ids`, checksum and position in a 4,096-token sequence.

    Null or empty text yields a chunk containing only the end token. Duplicate rows are packed separately.
    """
    return pack_pieces(
        chunk_documents(docs, packing_vocabulary()).withColumn(
            "ids_crc32", F.crc32("ids")
        )
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", keep_one_of_each_group),
    ("decontamination", remove_benchmark_leaks),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean a corpus and pack it into training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the packed pieces")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )

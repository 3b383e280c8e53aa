"""Queries that run each corpus operator on a folder of tables, replacing large outputs with digests.

Digests allow two runs to be compared without storing their full text or token ids.
"""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reeltide.llm.columns import id_and_text, sanitize_text
from reeltide.llm.decontamination import find_contamination
from reeltide.llm.jaccard import find_similarity_components
from reeltide.llm.language_id import identify_languages, extract_page_features
from reeltide.llm.language_model import LanguageModel
from reeltide.llm.license_templates import FAMILY_PHRASES
from reeltide.llm.licenses import scan_licenses
from reeltide.llm.line_dedup import drop_repeated_lines
from reeltide.llm.packing import chunk_documents, pack_pieces
from reeltide.llm.pii import RULE_KINDS, detect_pii
from reeltide.llm.shingle_sets import SimilarityRule
from reeltide.llm.token_store import read_token_store, write_token_store
from reeltide.llm.tokenizing import Vocabulary
from reeltide.llm.vector_search import build_index, search, quantize_embedding
from reeltide.operators.reuse import spread
from reeltide.session import new_work_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the full table `<name>.parquet` from `folder`."""
    return spread(spark.read.parquet(f"{folder}/{name}.parquet"))


def sql_definition(name: str) -> str:
    """Return the reference DuckDB SQL for the named query. Only queries expressible in SQL have one."""
    return (resources.files(__package__) / "sql" / f"{name}.sql").read_text(
        encoding="utf-8"
    )


def packing_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the tokenizer and EOS token id used for packed training sequences."""
    return Vocabulary.load("word_bpe_49k.json", end_id=1, folder=tokenizer_dir)


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Find (document, benchmark item) pairs where the document contains at least 80% of the item's five-word shingles."""
    return find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def identified_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Identify the language of each document and web page using a model trained on the document labels.

    Each row has either a `doc_id` or a `page_id`. Pages provide markup and URL features, while
    documents use their source as the host.
    """
    docs = read_table(spark, folder, "documents")
    features = docs.select(
        *id_and_text(), sanitize_text("source").alias("host")
    ).unionByName(
        extract_page_features(read_table(spark, folder, "pages")),
        allowMissingColumns=True,
    )
    return identify_languages(
        features, LanguageModel.fit(docs), ids=("doc_id", "page_id")
    )


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's match count per fixed rule, a digest of those matches, and all spans, including learned ones."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans,
                lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
            ),
            ",",
        )

    return detect_pii(read_table(spark, folder, "documents")).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in RULE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*RULE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def jaccard_components(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's three-word shingle count and connected component at a 90% Jaccard similarity threshold."""
    return find_similarity_components(
        read_table(spark, folder, "documents"), SimilarityRule(width=3, percent=90)
    )


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours by integer inner product for each embedding whose id is divisible by 20."""
    embeddings = read_table(spark, folder, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize_embedding(F.col("embedding"), scale=64).alias("vector")
    )
    return search(build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20)


def deduplicated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines found in ten or more documents, and return each document's line counts and remaining-text digest."""
    cleaned = drop_repeated_lines(
        read_table(spark, folder, "documents").select("doc_id", "text")
    )
    return cleaned.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def packed_pieces(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's token id checksum and its placement in a sequence of at most 4,096 tokens."""
    pieces = chunk_documents(
        read_table(spark, folder, "documents"), packing_vocabulary(tokenizer_dir)
    )
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def license_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's licence family match positions, the labels of all its notices, and the highest score."""

    def format_labels(notices_col: str) -> Column:
        return F.array_join(F.array_sort(F.array_distinct(f"{notices_col}.label")), ",")

    family_labels = [template.label for template in FAMILY_PHRASES]
    return (
        scan_licenses(read_table(spark, folder, "documents"))
        .withColumn(
            "base",
            F.filter("notices", lambda notice: notice["label"].isin(family_labels)),
        )
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.start").alias("first_word"),
            F.array_max("base.start").alias("last_word"),
            format_labels("base").alias("base_labels"),
            format_labels("notices").alias("labels"),
            F.coalesce(F.array_max("notices.score"), F.lit(0.0)).alias("score"),
        )
    )


def stored_token_ids(
    spark: SparkSession, folder: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to a token store in the shared folder, and read back each one's offset and checksum."""
    store_path = new_work_folder(spark)
    vocabulary = Vocabulary.load("byte_bpe_50k.json", end_id=0, folder=tokenizer_dir)
    write_token_store(read_table(spark, folder, "documents"), store_path, vocabulary)
    return read_token_store(spark, store_path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )

"""Jobs that run the operators with production settings on the full tables in a data directory.

The tables are ``documents (doc_id, text, lang, source, n_chars)``, ``labels (doc_id, quality)``
and ``embeddings (vec_id, embedding, label)``. Jobs that train a model hold out a fixed fraction of
the documents and flag them as ``held_out``, so that the output can be used for evaluation.
"""

import os
from functools import partial
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    regexp_replace,
    replace,
    sha2,
    struct,
    trim,
    xxhash64,
)

from tallymill.llm import bpe, packing
from tallymill.llm.context_tree import train_context_tree
from tallymill.llm.jaccard import SimilarityConfig, jaccard_join
from tallymill.llm.language import train_language_identifier
from tallymill.llm.neighbours import nearest_neighbours
from tallymill.llm.quality import train_quality_classifier
from tallymill.llm.repeats import remove_duplicate_spans
from tallymill.llm.unigram import train_unigram_model
from tallymill.llm.vector_duplicates import find_near_duplicates
from tallymill.llm.vocabulary import read_rank_file, read_tokenizer_file
from tallymill.session import run_concurrently
from tallymill.sources.tables import read_with_inferred_schema

# Minimum score for a document to be classified as high quality.
MIN_QUALITY = 0.7


def score_language_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a context tree and a unigram baseline."""
    docs = read_with_inferred_schema(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    train_docs = docs.filter(~_is_held_out(5, 1))
    trainers = {"tree": train_context_tree, "base": train_unigram_model}
    models = run_concurrently(
        spark, {name: partial(fit, train_docs) for name, fit in trainers.items()}
    )
    # Rows with the same id and text have identical scores, so deduplicating on this key is safe.
    keyed_docs = docs.select(
        struct("doc_id", xxhash64("text").alias("hash")).alias("row"), "text"
    )
    baseline = (
        models["base"]
        .score(keyed_docs)
        .withColumnRenamed("log10_probability", "base_score")
    )
    return baseline.join(
        models["tree"].score(keyed_docs).dropDuplicates(["row"]), "row"
    ).select(
        "row.doc_id",
        _is_held_out(5, 1, "row.doc_id").alias("held_out"),
        "n_tokens",
        "n_known",
        lit(models["base"].total).cast("bigint").alias("train_tokens"),
        "base_score",
        col("log10_probability").alias("score"),
        "bits_per_byte",
    )


def score_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's quality score and class from its nearest labelled neighbours."""
    docs = read_with_inferred_schema(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    labels = read_with_inferred_schema(spark, data_dir, "labels").filter(
        ~_is_held_out(4, 2)
    )
    return (
        train_quality_classifier(docs, labels)
        .score(docs)
        .select(
            "doc_id",
            _is_held_out(4, 2).alias("held_out"),
            "score",
            (col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
        )
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, with a cosine score and a low-confidence flag."""
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    identifier = train_language_identifier(docs.filter(~_is_held_out(3, 1)))
    return identifier.identify(docs.select("doc_id", "text")).select(
        "doc_id", _is_held_out(3, 1).alias("held_out"), "lang_pred", "score", "rejected"
    )


def pack_documents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each chunk's position and checksum."""
    chunks = pack_texts(
        read_with_inferred_schema(spark, data_dir, "documents"), tokenizer_dir
    )
    checksum = crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def round_trip_tokens(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded bytes."""
    vocabulary = read_rank_file(
        _resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    docs = read_with_inferred_schema(spark, data_dir, "documents").select(
        "doc_id", "text"
    )
    return bpe.encode(docs, vocabulary, and_decode=True).select(
        "doc_id",
        "n_tokens",
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def group_similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's component and match count, using word-trigram Jaccard >= 90%."""
    docs = read_with_inferred_schema(spark, data_dir, "documents")
    return jaccard_join(docs, SimilarityConfig(words=3, percent=90))


def measure_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words in duplicate spans and compute a digest of the remaining text."""
    deduplicated = remove_duplicate_spans(
        read_with_inferred_schema(spark, data_dir, "documents").select("doc_id", "text")
    )
    normalised_text = coalesce("text", lit(""))
    for whitespace in "\t\n\v\f\r":
        normalised_text = replace(normalised_text, lit(whitespace), lit(" "))
    digest = sha2(trim(regexp_replace(normalised_text, "  +", " ")), 256)
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def search_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 20 embeddings by inner product, using every twentieth id as a query."""
    embeddings = read_with_inferred_schema(spark, data_dir, "embeddings")
    return nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % 20 == 0), k=20
    )


def group_similar_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's component and match count, using cosine >= 0.93 within a label."""
    embeddings = read_with_inferred_schema(spark, data_dir, "embeddings")
    return find_near_duplicates(embeddings, cosine=0.93, within="label")


def pack_texts(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenise and pack ``(doc_id, text)``; see ``packing.pack_sequences`` for the output."""
    vocabulary = read_tokenizer_file(
        _resolve_tokenizer_path("byte_bpe_50k.json", tokenizer_dir)
    )
    return packing.pack_sequences(
        bpe.encode_without_shuffle(docs.select("doc_id", "text"), vocabulary)
    )


def _resolve_tokenizer_path(filename: str, tokenizer_dir: str | None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / filename


def _is_held_out(n_folds: int, fold: int, id_column: str = "doc_id") -> Column:
    """Return whether the id hashes to the held-out fold. Null ids are never held out."""
    return (crc32(col(id_column).cast("string")) % n_folds).eqNullSafe(fold)

"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage. All
but the last preserve the input columns. ``sf_dir`` is the input table directory, from which the
first stage reads ``labels``. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct, when

from tallymill.llm import jaccard
from tallymill.llm.jobs import MIN_QUALITY, pack_texts
from tallymill.llm.language import train_language_identifier
from tallymill.llm.quality import train_quality_classifier
from tallymill.llm.repeats import remove_duplicate_spans
from tallymill.sources.scratch import scratch_folder, short_lived_tables
from tallymill.sources.tables import read_with_inferred_schema


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a low nearest-neighbour quality score or no words."""
    classifier = train_quality_classifier(
        docs, read_with_inferred_schema(spark, sf_dir, "labels")
    )
    return (
        classifier.score(_wrap_as_struct(docs))
        .filter(col("score") >= MIN_QUALITY)
        .select("doc.*")
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or match none of the languages in ``lang``."""
    identifier = train_language_identifier(docs)
    return (
        identifier.identify(_wrap_as_struct(docs))
        .filter(~col("rejected"))
        .select("doc.*")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents at 80% Jaccard similarity over five-word shingles."""
    return jaccard.drop_near_duplicates(
        docs, jaccard.SimilarityConfig(words=5, percent=80)
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate spans of at least 35 words and drop any documents this leaves empty."""
    deduped = remove_duplicate_spans(
        docs.select(struct(*docs.drop("text")).alias("doc"), "text")
    )
    is_unchanged = col("n_removed") == 0
    updated_columns = {
        "text": col("text"),
        "n_chars": when(is_unchanged, col("doc.n_chars")).otherwise(length("text")),
    }
    return deduped.filter(is_unchanged | (col("n_removed") < col("n_words"))).select(
        *(
            updated_columns.get(name, col("doc")[name]).alias(name)
            for name in docs.columns
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise and pack into 1,024-token sequences, returning one row of token ids per chunk."""
    return pack_texts(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents`` and return the packed chunks.

    Each stage writes Parquet to a new directory named after it, which the next stage reads. These
    are created under ``output_dir``, which defaults to the cluster's shared scratch directory.
    """
    base_dir = output_dir or scratch_folder(spark, "corpus")
    docs = read_with_inferred_schema(spark, sf_dir, "documents")
    for name, stage in STAGES:
        with short_lived_tables(spark):
            stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{name}")
        docs = spark.read.parquet(f"{base_dir}/{name}")
    return docs


def _wrap_as_struct(docs: DataFrame) -> DataFrame:
    """Nest each row in a ``doc`` struct alongside ``text`` to avoid column name collisions."""
    return docs.select(struct("*").alias("doc"), "text")

"""Pipeline from raw documents to packed training sequences: filter, deduplicate (exact and near), mix and pack.

Each stage consumes the previous stage's output. All but the last return the ``documents`` schema.
Stage outputs are materialized to shared storage, so losing an executor only requires a re-read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.llm.jobs import (
    tokenize_with_checksums,
    read_corpus_table,
    plan_default_mix,
    trusted_ids,
)
from creditloom.llm.line_dedup import drop_duplicate_chunks
from creditloom.llm.mixing import apply_mix
from creditloom.llm.packing import pack_pieces
from creditloom.llm.quality import fit_quality_model, filter_by_quality
from creditloom.llm.rows import freeing_shuffles
from creditloom.llm.simhash import drop_near_duplicates
from creditloom.storage import materialize


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, too repetitive, or too dissimilar to the trusted documents."""
    return filter_by_quality(docs, fit_quality_model(docs, trusted_ids(spark, sf_dir)))


def deduplicate_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first occurrence of each duplicate chunk and drop documents that end up empty."""
    return drop_duplicate_chunks(docs).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document from each group of near-duplicates."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source reaches its target share of the word count."""
    return apply_mix(docs, plan_default_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the pieces of each document copy with their token IDs and positions in the training sequences."""
    return pack_pieces(tokenize_with_checksums(docs)).selectExpr(
        "* EXCEPT (ids)", "ids"
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("line_dedup", deduplicate_lines),
    ("simhash_near_dedup", deduplicate_documents),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in a corpus directory and return the packed pieces."""
    docs = read_corpus_table(spark, sf_dir)
    with freeing_shuffles(spark):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs

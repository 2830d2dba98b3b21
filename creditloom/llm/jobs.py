"""Jobs that run each operator over a full corpus table with production settings.

The corpus directory contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars),
``labels`` (doc_id, quality, toxic), ``pages`` (page_id, url, html) and ``embeddings`` (vec_id, embedding).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from creditloom.functions.names import Sql, literal
from creditloom.llm.embedding_dedup import find_near_duplicate_vectors
from creditloom.llm.html_text import extract_main_text
from creditloom.llm.language_model import fit_language_model, score_documents
from creditloom.llm.line_dedup import remove_duplicate_chunks
from creditloom.llm.mixing import (
    assign_round_robin_weights,
    compute_document_sizes,
    plan_mix,
)
from creditloom.llm.packing import MAX_TOKENS, pack_pieces
from creditloom.llm.pii import BASE_RECOGNIZERS, detect_pii
from creditloom.llm.quality import assess_quality, fit_quality_model
from creditloom.llm.sharding import write_shards
from creditloom.llm.simhash import find_near_duplicates
from creditloom.llm.tokens import tokenize_pieces, tokenizer_path
from creditloom.storage import get_path_fingerprint, resolve_output_dir, table_path

SOURCE_WEIGHT_CYCLE = (5, 2, 1)
TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2

# From the smallest file size that justifies a shuffle up to the typical Parquet row group size.
_REPARTITION_FILE_SIZE_RANGE = range(8 * 2**20, 128 * 2**20)
_IS_HOLDOUT = "crc32(string(doc_id)) % 10 <=> 0"


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a corpus table. A single file that would be read by one task is repartitioned across all cores."""
    path = table_path(data_dir, name)
    df, (n_bytes, n_files, _) = spark.read.parquet(path), get_path_fingerprint(
        spark, path
    )
    if n_files == 1 and n_bytes in _REPARTITION_FILE_SIZE_RANGE:
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of documents labelled high quality and not labelled toxic."""
    return (
        read_corpus_table(spark, data_dir, "labels")
        .where("quality = 1 AND NOT toxic <=> 1")
        .select("doc_id")
    )


def plan_default_mix(docs: DataFrame) -> DataFrame:
    """Plan a mix the size of the corpus, assigning source weights round-robin from ``SOURCE_WEIGHT_CYCLE``."""
    sizes = compute_document_sizes(docs)
    return plan_mix(sizes, assign_round_robin_weights(sizes, SOURCE_WEIGHT_CYCLE))


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces with ``TOKENIZER`` and add an ``ids_crc32`` checksum to each piece."""
    pieces = tokenize_pieces(
        docs, tokenizer_path(TOKENIZER, tokenizer_dir), END_OF_DOCUMENT_ID, MAX_TOKENS
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        F.crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "ids",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text and its length, so crawled pages can be used as documents."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return extracted.selectExpr(
        "page_id", "url", "text", "bigint(length(text)) AS n_chars"
    )


def document_shards(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write documents to size-limited shards for data loaders, and read back each document's location."""
    written = write_shards(
        read_corpus_table(spark, data_dir),
        resolve_output_dir(spark, output_dir, "shards"),
    )
    return written.select("doc_id", "shard", "depth", "n_bytes")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, with its source's size and target."""
    plan = plan_default_mix(read_corpus_table(spark, data_dir)).withColumn(
        "row", F.expr("explode(sequence(1, n_rows))")
    )
    return plan.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def sequence_layout(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed training sequences, with a checksum of its token ids."""
    return pack_pieces(
        tokenize_with_checksums(read_corpus_table(spark, data_dir), tokenizer_dir).drop(
            "ids"
        )
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and training eligibility, using the trusted documents as reference."""
    docs = read_corpus_table(spark, data_dir).select("doc_id", "text")
    return assess_quality(
        docs, fit_quality_model(docs, trusted_ids(spark, data_dir))
    ).drop("text")


def deduplicated_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without the passages that already occur earlier in the corpus."""
    deduplicated = remove_duplicate_chunks(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    )
    return deduplicated.selectExpr(
        "doc_id", "text", "bigint(length(text)) AS n_chars", "n_removed_lines"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all documents with a trigram model trained on 90% of them, holding out the rest for evaluation."""
    docs = read_corpus_table(spark, data_dir)
    model = fit_language_model(docs.where(f"NOT {_IS_HOLDOUT}"))
    return score_documents(docs, model).selectExpr(
        "doc_id",
        f"{_IS_HOLDOUT} AS held_out",
        "n_tokens",
        "n_known",
        f"{model.train_tokens}L AS train_tokens",
        "unigram_score AS base_score",
        "score",
        "perplexity",
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash and the smallest id in its near-duplicate cluster."""
    clustered = find_near_duplicates(read_corpus_table(spark, data_dir))
    return clustered.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate embeddings by cosine similarity and keep one per cluster."""
    return find_near_duplicate_vectors(read_corpus_table(spark, data_dir, "embeddings"))


def pii_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's count per base PII kind, a SHA-256 digest of those spans, and all detected spans."""
    kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    base_spans = (
        f"filter(spans, span -> span.kind IN ({', '.join(map(literal, kinds))}))"
    )
    return detect_pii(
        read_corpus_table(spark, data_dir).select("doc_id", "text")
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(spans, span -> span.kind = {literal(kind)}))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({_format_spans(base_spans)}, 256) AS base_sha256",
        f"{_format_spans('spans')} AS spans",
    )


def _format_spans(spans: Sql) -> Sql:
    return f"concat_ws(',', transform({spans}, span -> concat_ws(':', span.kind, span.start, span.end)))"

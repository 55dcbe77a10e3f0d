"""Queries that run the corpus operators on a data directory with production settings.

The directory contains `documents` (doc_id, text, lang, source, n_chars), `labels` (doc_id, quality,
toxic) and `benchmark` (item_id, text), each stored as NAME.parquet.
"""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from halfstar.llm import quality
from halfstar.llm.collocations import mine_collocations, top_collocations
from halfstar.llm.compression import evaluate_compression_quality
from halfstar.llm.contamination import find_contamination
from halfstar.llm.credentials import BASE_PATTERNS, scan_secrets
from halfstar.llm.labelled import is_held_out
from halfstar.llm.mixing import ADDED_COLUMNS, count_words, mix_sources
from halfstar.llm.near_duplicates import join_near_duplicates
from halfstar.llm.packing import pack_documents
from halfstar.llm.parity import Similarity
from halfstar.llm.personal_data import find_personal_data
from halfstar.llm.search import search_documents
from halfstar.llm.spans import format_spans
from halfstar.llm.substrings import remove_repeated_substrings
from halfstar.llm.wordpieces import count_tokens, read_vocabulary
from halfstar.runtime.scratch import stage

# Per label, the (modulus, remainder) that selects the document ids held out from training.
HOLD_OUTS = {"quality": (4, 2), "toxic": (5, 0)}


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the data directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def training_labels(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Return `doc_id` and the given `labels` column as `label`, excluding held-out documents."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.where(~is_held_out(*HOLD_OUTS[name])).select(
        "doc_id", F.col(name).alias("label")
    )


def compression_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics and whether its compression ratio is prose-like."""
    metrics = evaluate_compression_quality(read_corpus_table(spark, data_dir))
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return metrics.select(
        "doc_id", *count_cols, "base_failed", "kept", "ratio", "verdict"
    )


def temperature_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a corpus-sized mixture, using temperature sampling to weight sources more evenly."""
    docs = read_corpus_table(spark, data_dir)
    sizes = stage(docs.select("doc_id", "source", count_words("text").alias("n_words")))
    return mix_sources(sizes, tokens=sizes.n_words).select(
        "doc_id", "source", *ADDED_COLUMNS
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of its strict regex matches."""
    pii = find_personal_data(read_corpus_table(spark, data_dir))
    return pii.select(
        "doc_id",
        *_span_summary_columns(F.col("spans"), ("email", "ip", "card", "phone")),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality."""
    docs = read_corpus_table(spark, data_dir)
    model = quality.fit_quality(docs, training_labels(spark, data_dir, "quality"))
    return _predict_labels(docs, "quality", model.score("text"), quality.THRESHOLD)


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan for secrets, treating each document as a repository and its source as the owner."""
    findings = F.col("findings")
    verdict_counts = [
        _count(findings, "verdict", verdict) for verdict in ("live", "example")
    ]
    report = scan_secrets(read_corpus_table(spark, data_dir)).report()
    return report.select(
        "doc_id", *_span_summary_columns(findings, BASE_PATTERNS), *verdict_counts
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words duplicated from earlier documents and hash the remaining text."""
    cleaned = remove_repeated_substrings(
        read_corpus_table(spark, data_dir), render=lambda t: F.sha2(t, 256)
    )
    return cleaned.select(
        "doc_id", "n_words", "n_removed", F.col("text").alias("kept_sha256")
    )


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count the words and greedy WordPiece tokens in each document."""
    return count_tokens(read_corpus_table(spark, data_dir), read_vocabulary(vocabulary))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a near-duplicate cluster (four-word shingles, Jaccard >= 0.85)."""
    docs = read_corpus_table(spark, data_dir)
    return join_near_duplicates(docs, Similarity(shingle_words=4, percent=85)).classes()


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, matched benchmark item count and best match."""
    docs = read_corpus_table(spark, data_dir)
    report = find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).report(docs)
    best_match = F.get("matches", 0)
    return report.select(
        "doc_id",
        "contaminated",
        F.size("matches").cast("long").alias("n_items"),
        best_match.item_id.alias("item_id"),
        F.coalesce(best_match.similarity, F.lit(0.0)).alias("similarity"),
    )


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 collocations of two to four words for each language."""
    ranked = top_collocations(mine_collocations(read_corpus_table(spark, data_dir)))
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 documents by BM25 score for each benchmark item."""
    docs = read_corpus_table(spark, data_dir)
    return search_documents(docs, read_corpus_table(spark, data_dir, "benchmark"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str | None = None
) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each chunk's position and checksum."""
    chunks = pack_documents(read_corpus_table(spark, data_dir), tokenizer).pieces()
    checksum = F.crc32("ids").alias("ids_crc32")
    position_cols = ("sequence_id", "offset")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", *position_cols
    )


def _predict_labels(
    docs: DataFrame, label: str, score: Column, threshold: float
) -> DataFrame:
    held_out = is_held_out(*HOLD_OUTS[label]).alias("held_out")
    scored = docs.select("doc_id", held_out, score.alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _span_summary_columns(spans: Column, kinds: Iterable[str]) -> list[Column]:
    base_spans = F.filter(spans, lambda span: span.base)
    counts = [_count(base_spans, "kind", kind) for kind in kinds]
    digest = F.sha2(format_spans(base_spans), 256).alias("base_sha256")
    return [*counts, digest, format_spans(spans).alias("spans")]


def _count(spans: Column, field: str, value: str) -> Column:
    matching = F.filter(spans, lambda span: span[field] == value)
    return F.size(matching).cast("long").alias(f"n_{value}")

"""Five-stage pipeline that turns raw documents into a training mixture.

Each stage consumes the full output of the previous one. All but the last preserve the input schema,
including any extra columns. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession

from halfstar.llm import quality
from halfstar.llm.contamination import find_contamination
from halfstar.llm.credentials import scan_secrets
from halfstar.llm.mixing import mix_sources
from halfstar.llm.near_duplicates import join_near_duplicates
from halfstar.llm.queries import read_corpus_table, training_labels
from halfstar.runtime.scratch import stage


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in `data_dir`.

    Null text is scored as empty, and duplicate rows are kept or dropped together. If the labels do
    not cover both classes, the classifier cannot be trained and all documents are kept.
    """
    model = quality.fit_quality(docs, training_labels(spark, data_dir, "quality"))
    return (
        docs.where(model.score("text") >= quality.THRESHOLD) if model.informed else docs
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate cluster (5-word shingles, 0.8 similarity).

    Duplicate rows collapse to one. Documents without words are never clustered and are all kept.
    """
    return join_near_duplicates(docs).deduplicate(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents containing a verbatim or edited item from the benchmark in `data_dir`.

    Null and empty texts are kept. Duplicate rows are kept or dropped together.
    """
    return find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    ).remove(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Redact credentials, except widely copied examples, and update `n_chars` to match.

    No rows are dropped. Rows without a secret, including those with null text, are unchanged.
    """
    return scan_secrets(docs).redact(docs, length="n_chars")


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Upsample and downsample documents to weight the sources more evenly.

    Returns one row per sample, with its epoch and position. Documents without words are skipped.
    """
    return mix_sources(docs)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secret_scan", redact_secrets),
    ("source_mixing", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in `data_dir`, materializing each result as Parquet."""
    docs = read_corpus_table(spark, data_dir)
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, data_dir))
    return docs

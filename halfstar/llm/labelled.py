"""Shared classifier utilities: labelled text selection, sampling and probability calibration."""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.screens import Screen, first_matching_filter
from halfstar.llm.shipping import ship_package
from halfstar.runtime.frames import create_literal_df
from halfstar.runtime.scratch import stage

NUM_FOLDS = 3
# Fixed per-row overhead, so that empty texts also count towards the sample's byte limit.
ROW_BYTES = 64
# Materializing the labelled texts is worth the saved scans up to this fraction of the corpus.
COPIED_SHARE = 0.1
AMBIGUOUS_LABEL = -1


@dataclass(frozen=True)
class LabelledSample:
    """Labelled `rows` (draw, fold, label, text). `draw` is the text hash and determines the fold."""

    rows: DataFrame
    n_bytes: int


def is_held_out(modulus: int, remainder: int) -> Column:
    """Check whether CRC-32(`doc_id` as a string) % `modulus` is `remainder`. False for null ids."""
    return (F.crc32(F.col("doc_id").cast("string")) % modulus).eqNullSafe(remainder)


def get_labelled_texts(docs: DataFrame, labels: DataFrame) -> LabelledSample:
    """Return all distinct labelled texts without collecting them to the driver.

    Labels follow the rules of `sample_labelled_texts`. Deduplication and label resolution use only
    ids and hashes. One membership filter per class then labels the texts map-side. The hashes also
    identify the texts these filters mislabel, and a third filter routes those through a join. Every
    label is therefore exact, and very little text is shuffled.
    """
    ship_package(docs.sparkSession)
    texts = _hash_texts(docs)
    join_keys = ["doc_id", "draw"]
    key = F.xxhash64(*join_keys)
    label = F.col("label")
    sizes = stage(
        texts.select(*join_keys, (F.octet_length("text") + ROW_BYTES).alias("size"))
    )
    resolved_labels = stage(
        sizes.join(_aggregate_label_votes(labels), "doc_id")
        .groupBy("draw")
        .agg(
            F.min("doc_id").alias("doc_id"),
            (F.min_by("vote", "doc_id") > 0.5).cast("int").alias("label"),
        )
    )
    class_filters = {
        value: Screen.of(resolved_labels.where(label == value).select(key))
        for value in (0, 1)
    }
    candidates = sizes.withColumn(
        "guess", first_matching_filter(class_filters, key)
    ).dropna(subset="guess")
    checked = stage(candidates.join(resolved_labels, join_keys, "left"))
    mismatch_filter = Screen.of(
        checked.where(~label.eqNullSafe(F.col("guess"))).select(key)
    )

    labelled = texts.withColumn(
        "label",
        first_matching_filter({AMBIGUOUS_LABEL: mismatch_filter, **class_filters}, key),
    )
    relabelled = stage(
        labelled.where(label == AMBIGUOUS_LABEL)
        .drop("label")
        .join(resolved_labels, join_keys)
    )
    fold = F.pmod("draw", F.lit(NUM_FOLDS)).cast("int").alias("fold")
    rows = (
        labelled.where(label != AMBIGUOUS_LABEL)
        .unionByName(relabelled)
        .select("draw", fold, label, "text")
    )
    n_bytes, corpus_bytes = (
        df.agg(F.zeroifnull(F.sum("size"))).first()[0]
        for df in (checked.dropna(subset="label"), sizes)
    )
    return LabelledSample(
        stage(rows) if n_bytes <= COPIED_SHARE * corpus_bytes else rows, n_bytes
    )


def sample_labelled_texts(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> LabelledSample:
    """Sample distinct labelled texts by hash, up to `max_rows` rows and `max_bytes` in total.

    `labels` has `doc_id` and `label`. Labels other than 0 and 1 are ignored, and multiple labels are
    resolved by majority vote. Documents with a tied vote, a null id or a null text are dropped.
    """
    sampled_votes = (
        _aggregate_label_votes(labels)
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )
    texts = _hash_texts(docs)
    sizes = texts.join(F.broadcast(sampled_votes), "doc_id").groupBy(
        "draw", "doc_id", "vote"
    )
    sizes = sizes.agg(F.sum(F.octet_length("text") + ROW_BYTES))

    selected, n_bytes = {}, 0
    for text_hash, doc_id, vote, size in sizes.orderBy("draw", "doc_id").take(max_rows):
        if text_hash not in selected and n_bytes + size <= max_bytes:
            selected[text_hash] = (
                doc_id,
                text_hash,
                text_hash % NUM_FOLDS,
                round(vote),
            )
            n_bytes += size
    schema = "doc_id BIGINT, draw BIGINT, fold INT, label INT"
    selected_df = F.broadcast(
        create_literal_df(docs.sparkSession, selected.values(), schema)
    )
    rows = texts.join(selected_df, ["doc_id", "draw"]).select(
        "draw", "fold", "label", "text"
    )
    return LabelledSample(rows, n_bytes)


def _aggregate_label_votes(labels: DataFrame) -> DataFrame:
    valid_labels = labels.where(F.col("doc_id").isNotNull() & F.col("label").isin(0, 1))
    return (
        valid_labels.groupBy("doc_id")
        .agg(F.avg("label").alias("vote"))
        .where("vote != 0.5")
    )


def _hash_texts(docs: DataFrame) -> DataFrame:
    return docs.select("doc_id", "text", F.xxhash64("text").alias("draw")).dropna()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def smooth_labels(labels: np.ndarray) -> np.ndarray:
    """Replace labels with Platt's targets, which keep calibration finite for separable classes."""
    low, high = platt_targets(len(labels), labels.sum())
    return np.where(labels, high, low)


def platt_targets(n_labels: int, n_positives: int) -> tuple[float, float]:
    """Return the targets that `smooth_labels` uses for labels 0 and 1, given the label counts."""
    return 1 / (n_labels - n_positives + 2), (n_positives + 1) / (n_positives + 2)


def fit_standardizer(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and standard deviation of each column. Constant columns get a scale of 1."""
    if not len(features):
        return np.zeros(features.shape[1]), np.ones(features.shape[1])
    std = features.std(axis=0)
    return features.mean(axis=0), np.where(std > 1e-9, std, 1)

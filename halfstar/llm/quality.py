"""A document quality classifier based on random-indexing word vectors.

Each word has a sparse random index vector derived from its hash. Its context vector is the sum of
the index vectors of its neighbours over the whole corpus (Kanerva et al., 2000). Word shapes get
context vectors in the same way, providing a fallback for rare words.
The vectors are pooled into document features and scored by a small neural network.
"""

import logging
from dataclasses import dataclass
from itertools import pairwise
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame

from halfstar.llm.batches import (
    Texts,
    aggregate_corpus_counters,
    flatten_list_column,
    make_text_udf,
)
from halfstar.llm.labelled import sample_labelled_texts
from halfstar.llm.network import Network, fit_network
from halfstar.llm.words import Words

THRESHOLD = 0.7
DIMENSIONS = 32
# Words are hashed into a fixed number of vectors, so the table does not grow with the corpus.
WORD_VECTORS = 1 << 15
# Each vector uses 128 bytes in the broadcast model, and twice that per task during aggregation.
MAX_WORD_VECTORS = 1 << 22
SHAPE_VECTORS = 256
# Number of non-zero index vector entries for each context side (left and right).
INDEX_ENTRIES = 2
# Pseudo-count of average words added during pooling, to shrink very short texts towards the mean.
PRIOR_WORDS = 4
POOLING_BATCH_SIZE = 4096
N_FEATURES = 2 * (DIMENSIONS + 2) + 1

# Byte classes used to build word shapes. All other ASCII characters are class 0.
BYTE_CLASSES = (ascii_lowercase, ascii_uppercase, digits, ".,;:", "!?", "\"'()")
BYTE_TO_CLASS = np.array(
    [
        sum(n for n, chars in enumerate(BYTE_CLASSES, 1) if chr(byte) in chars)
        for byte in range(128)
    ]
    + [len(BYTE_CLASSES) + 1] * 128
)
LENGTH_TO_BUCKET = np.array([0, 0, 1, 1, 2, 2, 2, 2, 3])

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class QualityModel:
    """A fixed-size word vector table (4 MB by default) and a network that scores pooled features.

    `informed` is true if the training sample contained both classes.
    """

    vectors: Broadcast
    network: Network
    informed: bool

    def score(self, text: Column | str) -> Column:
        """Return the probability of label 1 for the full text. Null text is treated as empty."""

        def predict_proba(texts: Texts) -> np.ndarray:
            return self.network.probabilities(
                pool_text_features(self.vectors.value, texts)
            )

        return make_text_udf(predict_proba, "DOUBLE")(text)


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = 20_000,
    max_bytes: int = 256 << 20,
    n_vectors: int = WORD_VECTORS,
) -> QualityModel:
    """Fit word vectors on all of `docs`, then train the network on a sample of labelled documents.

    `max_rows` and `max_bytes` limit the sample; see `sample_labelled_texts` for how null, tied and
    duplicate labels are handled. Features use only the text; other columns are ignored. Without
    labelled documents, every score is 0.5. A warning is logged unless both classes are present.

    Words are hashed into `n_vectors` vectors, a power of two. Increase it for a large vocabulary.
    """
    vectors = docs.sparkSession.sparkContext.broadcast(
        fit_word_vectors(docs, n_vectors)
    )
    features_udf = make_text_udf(
        lambda texts: list(pool_text_features(vectors.value, texts)), "ARRAY<DOUBLE>"
    )
    sample = sample_labelled_texts(docs, labels, max_rows, max_bytes).rows
    rows = (
        sample.withColumn("features", features_udf("text"))
        .drop("text")
        .toArrow()
        .sort_by("draw")
    )
    features = flatten_list_column(rows["features"]).reshape(-1, N_FEATURES)
    network = fit_network(features, rows["label"].to_numpy(), rows["fold"].to_numpy())
    has_both_classes = len(rows["label"].unique()) == 2
    if not has_both_classes:
        log.warning(
            "The labels do not show both good and bad texts, so the scores mean nothing."
        )
    return QualityModel(vectors, network, has_both_classes)


def fit_word_vectors(docs: DataFrame, n_vectors: int = WORD_VECTORS) -> np.ndarray:
    """Compute centred, L2-normalized context vectors, with word rows followed by shape rows."""
    if not 0 < n_vectors <= MAX_WORD_VECTORS or n_vectors.bit_count() != 1:
        raise ValueError(
            f"The number of vectors must be a power of two up to {MAX_WORD_VECTORS}."
        )
    size = (n_vectors + SHAPE_VECTORS) * DIMENSIONS
    sums = aggregate_corpus_counters(docs, size, add_contexts).reshape(-1, DIMENSIONS)
    # A few frequent words dominate every context, so subtract the mean direction.
    centred = _l2_normalize(sums) - _l2_normalize(sums.sum(axis=0)) * sums.any(
        axis=1, keepdims=True
    )
    return _l2_normalize(centred).astype(np.float32)


def add_contexts(sums: np.ndarray, texts: Texts) -> None:
    """Add each word's index vector to the context vectors of its neighbours, in place."""
    words = Words(texts)
    n_vectors = len(sums) // DIMENSIONS - SHAPE_VECTORS
    row_offsets = _vector_indices(words, n_vectors) * DIMENSIONS
    left = words.window_starts(2)
    for side, (targets, neighbours) in enumerate([(left, left + 1), (left + 1, left)]):
        hash_bytes = words.hashes[neighbours].view(np.int8).reshape(-1, 8)
        starts = row_offsets[:, targets]
        for entry in range(side * INDEX_ENTRIES, (side + 1) * INDEX_ENTRIES):
            hash_byte = hash_bytes[:, entry].astype(np.int64)
            dimension = hash_byte % DIMENSIONS
            sign = (hash_byte >> 7) | 1
            for start in starts:
                np.add.at(sums, start + dimension, sign)


def pool_text_features(vectors: np.ndarray, texts: Texts) -> np.ndarray:
    """Compute `N_FEATURES` pooled features per text.

    For both words and word shapes, these are the mean vector, its L2 norm and the mean cosine
    similarity between neighbours. The last is the inverse square root of the smoothed word count.
    """
    words = Words(texts)
    indices = _vector_indices(words, len(vectors) - SHAPE_VECTORS)
    sums = np.zeros((len(texts), 2, DIMENSIONS))
    cosines = np.zeros((len(texts), 2))
    ones = np.ones(POOLING_BATCH_SIZE, np.float32)
    for text_idx, (text_start, text_end) in enumerate(pairwise(words.bounds.tolist())):
        for start in range(text_start, text_end, POOLING_BATCH_SIZE):
            count = min(POOLING_BATCH_SIZE, text_end - start)
            batch = vectors.take(
                indices[:, start : min(start + count + 1, text_end)], axis=0
            )
            sums[text_idx] += ones[:count] @ batch[:, :count]
            cosines[text_idx] += [
                np.vdot(sequence[1:], sequence[:-1]) for sequence in batch
            ]
    weights = 1 / (words.counts[:, None] + PRIOR_WORDS)
    pooled = np.hstack(
        [*sums.transpose(1, 0, 2), np.linalg.norm(sums, axis=2), cosines]
    )
    return np.hstack([pooled * weights, np.sqrt(weights)])


def _vector_indices(words: Words, n_vectors: int = WORD_VECTORS) -> np.ndarray:
    """Return table indices for each word and its shape (first/last byte class, length bucket)."""
    raw_bytes = np.frombuffer(words.data, np.uint8)
    shapes = (
        BYTE_TO_CLASS[raw_bytes[words.starts]] * 8
        + BYTE_TO_CLASS[raw_bytes[words.ends - 1]]
    )
    shapes = shapes * 4 + LENGTH_TO_BUCKET.take(words.ends - words.starts, mode="clip")
    word_indices = (words.hashes.view(np.int64) >> 32) & (n_vectors - 1)
    return np.stack([word_indices, n_vectors + shapes])


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-12)

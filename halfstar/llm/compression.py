"""Quality filters that flag text whose compression ratio is too low or too high for prose."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import Texts, make_text_udf
from halfstar.llm.words import Words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOLS = b"#*$%&|<>"
# Whitespace and UTF-8 continuation bytes.
UNCOUNTED_BYTES = b" \t\n\v\f\r" + bytes(range(0x80, 0xC0))
METRICS_SCHEMA = """
    n_words BIGINT, word_chars BIGINT, n_symbols BIGINT, n_dup_lines BIGINT, n_repeat_words BIGINT,
    ratio DOUBLE, repetitive_chunks DOUBLE, incompressible_chunks DOUBLE, verdict STRING
"""


@dataclass(frozen=True)
class CompressionThresholds:
    """Allowed Zstandard compression ratios (compressed size / original size).

    `limits` holds (bytes, min ratio, max ratio) entries, interpolated on a log scale. Short texts
    compress worse, so their bounds are higher, and below the first size the ratio is not meaningful.
    Per-chunk checks catch low-quality sections that would be averaged out in a long text.
    """

    limits: tuple[tuple[int, float, float], ...] = (
        (64, 0.45, 1.20),
        (128, 0.38, 1.05),
        (256, 0.34, 0.92),
        (512, 0.32, 0.82),
        (1024, 0.30, 0.76),
        (4096, 0.26, 0.70),
        (16384, 0.22, 0.66),
        (65536, 0.18, 0.64),
    )
    chunk_bytes: int = 2048
    max_bad_chunks: float = 0.3
    level: int = 3

    def band(self, n_bytes: int) -> tuple[float, float]:
        """Return the minimum and maximum ratio allowed for a text of `n_bytes` bytes."""
        sizes, min_ratios, max_ratios = zip(*self.limits)
        if n_bytes < sizes[0]:
            return 0.0, np.inf
        log_bytes = np.log(n_bytes)
        log_sizes = np.log(sizes)
        return np.interp(log_bytes, log_sizes, min_ratios), np.interp(
            log_bytes, log_sizes, max_ratios
        )


def evaluate_compression_quality(
    docs: DataFrame, bands: CompressionThresholds = CompressionThresholds()
) -> DataFrame:
    """Return `doc_id`, the full-text `METRICS_SCHEMA` metrics, `base_failed` and `kept` per row.

    `base_failed` flags texts with fewer than 50 words or with over half their words in repeated
    trigrams. `verdict` is "repetitive" or "incompressible" if the full text or too large a fraction
    of its chunks is outside the ratio bounds, and "prose" otherwise. `kept` means both checks pass.

    Null text is treated as empty: counts are 0, the ratio is null and `kept` is false. Rows are
    evaluated independently, so duplicate rows and null IDs are preserved. Other columns are ignored.
    """
    metrics_udf = make_text_udf(partial(_compute_text_metrics, bands), METRICS_SCHEMA)
    metrics = docs.select("doc_id", metrics_udf("text").alias("found")).select(
        "doc_id", "found.*"
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | is_repetitive
    passes_checks = ~base_failed & (F.col("verdict") == "prose")
    return metrics.withColumns({"base_failed": base_failed, "kept": passes_checks})


def _compute_text_metrics(bands: CompressionThresholds, texts: Texts) -> list[tuple]:
    compressor = zstandard.ZstdCompressor(bands.level, write_content_size=False)
    words = Words(texts)
    rows = []
    for text, n_words, n_repeats in zip(
        texts, words.counts, _count_repeated_words(words)
    ):
        lines = [line for line in text.split(b"\n") if line.strip()]
        word_chars = len(text.translate(None, UNCOUNTED_BYTES))
        n_symbols = len(text) - len(text.translate(None, SYMBOLS))
        counts = (
            n_words,
            word_chars,
            n_symbols,
            len(lines) - len(set(lines)),
            n_repeats,
        )
        rows.append(counts + _classify_by_compression(text, bands, compressor))
    return rows


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text."""
    ngram_starts, hashes = words.windows(REPEAT_WINDOW)
    keys = words.per_text(ngram_starts, hashes)
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = ngram_starts[order[np.r_[duplicate_indices, duplicate_indices + 1]]]
    covered = np.zeros(len(words.starts), bool)
    for offset in range(REPEAT_WINDOW):
        covered[repeat_starts + offset] = True
    return np.bincount(words.owners[covered], minlength=len(words.counts))


def _classify_by_compression(
    text: bytes, bands: CompressionThresholds, compressor: zstandard.ZstdCompressor
) -> tuple:
    if not text:
        return None, 0.0, 0.0, "prose"
    chunk_size = min(bands.chunk_bytes, len(text))
    # The last chunk may overlap the previous one so that equal-sized chunks cover every byte.
    starts = [*range(0, len(text) - chunk_size, chunk_size), len(text) - chunk_size]
    ratios = [
        len(compressor.compress(text[start : start + chunk_size])) / chunk_size
        for start in starts
    ]
    min_ratio, max_ratio = bands.band(chunk_size)
    fraction_below = sum(ratio < min_ratio for ratio in ratios) / len(ratios)
    fraction_above = sum(ratio > max_ratio for ratio in ratios) / len(ratios)

    ratio = len(compressor.compress(text)) / len(text)
    min_ratio, max_ratio = bands.band(len(text))
    if ratio < min_ratio or fraction_below > bands.max_bad_chunks:
        return ratio, fraction_below, fraction_above, "repetitive"
    if ratio > max_ratio or fraction_above > bands.max_bad_chunks:
        return ratio, fraction_below, fraction_above, "incompressible"
    return ratio, fraction_below, fraction_above, "prose"

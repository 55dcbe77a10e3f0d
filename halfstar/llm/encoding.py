"""Batch-encode texts into token ids using a `tokenizers` file.

Tokenizing costs far more than a cache lookup, and nine words in ten are repeats. A byte-level
tokenizer never merges a non-whitespace character with the space that follows it. Texts are split
at those boundaries, and only chunks missing from the worker's cache are tokenized.
"""

import json
import os
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from halfstar.llm.batches import Texts, to_binary_array, decoded, from_binary_array
from halfstar.llm.shipping import ship_package
from halfstar.llm.words import lengths_to_bounds

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
ID = np.dtype("<u4")
# These limits keep each worker's chunk cache at about 100 MB.
REMEMBERED_CHUNKS = 680_000
REMEMBERED_BYTES = 48
CHUNKS_PER_CALL = 64


@dataclass(frozen=True)
class Encoder:
    """A broadcast tokenizer definition for use in Spark tasks."""

    definition: Broadcast

    @classmethod
    def read(cls, spark: SparkSession, path: str | None = None) -> "Encoder":
        """Load a local tokenizer file, by default `DEFAULT_TOKENIZER` under TOKENIZER_DIR."""
        if path is None:
            if "TOKENIZER_DIR" not in os.environ:
                raise ValueError(
                    "Give the path of a tokenizer file, or set TOKENIZER_DIR."
                )
            path = os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
        ship_package(spark)
        return cls(spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8")))

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Return concatenated token ids, without special tokens, and the bounds of each text."""
        texts = [text if text.isascii() else decoded(text).encode() for text in texts]
        return _load_encoder(self.definition.value).encode(texts)


@lru_cache(maxsize=1)
def _load_encoder(definition: str) -> "_WholeTexts":
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return (
        _ChunkedEncoder
        if _supports_chunked_encoding(json.loads(definition))
        else _WholeTexts
    )(tokenizer)


def _supports_chunked_encoding(definition: dict) -> bool:
    pre_tokenizer = definition["pre_tokenizer"] or {}
    model = definition["model"]
    unsupported_options = ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
    return (
        definition["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and model.get("type") == "BPE"
        and not any(map(model.get, unsupported_options))
        and set(ByteLevel.alphabet()) <= model["vocab"].keys()
        and not any(
            token["rstrip"] or " " in token["content"]
            for token in definition["added_tokens"]
        )
    )


class _WholeTexts:
    """Encoder that tokenizes each text in full. Works with any tokenizer."""

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        strings = [text.decode() for text in texts]
        encodings = self.tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), ID
        )
        return ids, lengths_to_bounds([len(encoding) for encoding in encodings])


class _ChunkedEncoder(_WholeTexts):
    """Caching encoder for byte-level tokenizers. Produces the same ids as `_WholeTexts`."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__(tokenizer)
        vocabulary = tokenizer.get_vocab()
        self.widths = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self.widths[list(vocabulary.values())] = list(map(len, vocabulary))
        for token_id, token in tokenizer.get_added_tokens_decoder().items():
            self.widths[token_id] = len(token.content.encode())
        self.remembered: dict[bytes, bytes] = {}

    def encode(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        data = b"".join(texts)
        text_bounds = lengths_to_bounds([len(text) for text in texts])
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[text_bounds] = is_boundary[_spaces_after_words(data)] = True
        chunk_bounds = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, chunk_bounds).dictionary_encode()
        distinct_encodings = pa.array(
            self._ids_of(chunks.dictionary.to_numpy(False).tolist()), pa.binary()
        )
        ids, bounds = from_binary_array(distinct_encodings.take(chunks.indices))
        return (
            ids.view(ID),
            bounds[np.searchsorted(chunk_bounds, text_bounds)] // ID.itemsize,
        )

    def _ids_of(self, chunks: Texts) -> list[bytes]:
        encodings = list(map(self.remembered.get, chunks))
        cache_misses = [index for index, ids in enumerate(encodings) if ids is None]
        if len(self.remembered) + len(cache_misses) > REMEMBERED_CHUNKS:
            # Common words are cached early, so evict the newer half.
            for _ in range(len(self.remembered) // 2):
                self.remembered.popitem()
        for index, ids in zip(
            cache_misses, self._tokenize([chunks[index] for index in cache_misses])
        ):
            encodings[index] = ids
            if len(chunks[index]) <= REMEMBERED_BYTES:
                self.remembered[chunks[index]] = ids
        return encodings

    def _tokenize(self, chunks: Texts) -> list[bytes]:
        """Tokenize independent chunks together, then split the ids at the chunks' byte offsets."""
        data = b"".join(chunks)
        bounds = lengths_to_bounds([len(chunk) for chunk in chunks])
        starts_segment = ~np.isin(bounds, _spaces_after_words(data))
        starts_segment[::CHUNKS_PER_CALL] = True
        segments = [
            data[start:end] for start, end in pairwise(bounds[starts_segment].tolist())
        ]
        ids, _ = super().encode(segments)
        id_bounds = (
            np.searchsorted(lengths_to_bounds(self.widths[ids]), bounds) * ID.itemsize
        )
        return to_binary_array(ids, id_bounds).to_numpy(False).tolist()


def _spaces_after_words(data: bytes) -> np.ndarray:
    """Return offsets of spaces following a character whose UTF-8 lead byte rules out whitespace."""
    octets = np.frombuffer(b"\0\0\0" + data, np.uint8)
    spaces = np.flatnonzero(octets == ord(" "))
    prev1, prev2, prev3 = (octets[spaces - offset] for offset in (1, 2, 3))
    non_whitespace = (0x21 <= prev1) & (prev1 <= 0x7E) | (0xC3 <= prev2) & (
        prev2 <= 0xDF
    )
    return (
        spaces[non_whitespace | (prev3 == 0xE0) | (0xE4 <= prev3) & (prev3 <= 0xEF)] - 3
    )

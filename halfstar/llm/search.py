"""BM25 top-k document retrieval for a set of queries.

Documents are scanned once and staged as term vectors restricted to the query vocabulary. Queries
are then broadcast in blocks of bounded size. Each task builds and searches FP-trees over its own
vectors, so only its top `k` documents per query are shuffled.

Terms are compared by 64-bit hashes.
"""

import math
from collections.abc import Iterator
from functools import partial
from string import ascii_letters, digits
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import as_bytes, flatten_list_column, lists, slice_batches
from halfstar.llm.fptree import BM25, Node, Queries, TopKSearch, build_tree
from halfstar.llm.screens import Screen
from halfstar.llm.shipping import ship_package
from halfstar.llm.words import Words, lengths_to_bounds, find_sorted_indices, run_starts
from halfstar.operators.ranking import first_rows_per_group, with_position
from halfstar.runtime.frames import union_all
from halfstar.runtime.parallel import ensure_min_partitions
from halfstar.runtime.scratch import stage

# Translation table: lowercase ASCII alphanumerics, map other ASCII to a space, keep non-ASCII.
TERM_BYTES = bytes(
    ord(chr(byte).lower()) if chr(byte) in ascii_letters + digits else ord(" ")
    for byte in range(128)
) + bytes(range(128, 256))
# Maximum terms per query block, excluding its last query. Each term takes at most 24 bytes.
BLOCK_TERMS = 1 << 18
TREE_TERMS = 1 << 19

TERM_VECTOR_SCHEMA = "n BIGINT, terms ARRAY<BIGINT>, tfs ARRAY<INT>"


class _QueryBlock(NamedTuple):
    """A block of queries with their item IDs, sorted term hashes and the term ID of each hash."""

    queries: Queries
    item_ids: pa.Array
    hashes: np.ndarray
    numbers: np.ndarray


def search_documents(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 20,
    ranking: BM25 = BM25(),
    block_terms: int = BLOCK_TERMS,
) -> DataFrame:
    """Return `rank`, `doc_id` and `score` of the top `k` documents per query (`item_id`, `text`).

    A term is a run of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased. Its IDF
    weight is floor(1000 ln((2 N + 2) / (2 df + 1))), where N is the number of documents with at
    least one term. Query terms count once per occurrence. Only positive scores are returned.

    Ties are broken by ascending `doc_id`, nulls last. A null or empty text has no terms and never
    matches. Duplicate documents are counted and returned separately. Duplicate queries are ranked
    once, and different texts with the same (nullable) `item_id` are ranked separately. Other
    columns are ignored. The result is empty if either input is empty.
    """
    if k < 1:
        raise ValueError("A list must have room for a document.")
    spark = docs.sparkSession
    ship_package(spark)
    id_type = queries.schema["item_id"].dataType.simpleString()
    query_vectors = _build_query_vectors(queries, id_type)
    vocabulary = query_vectors.select(F.explode("terms").alias("term")).distinct()
    vectorize = partial(_compute_term_vectors, Screen.of(vocabulary))
    texts = ensure_min_partitions(docs.select("doc_id", "text"))
    doc_vectors = stage(
        texts.mapInArrow(vectorize, f"doc_id BIGINT, {TERM_VECTOR_SCHEMA}")
    )

    n_docs, n_terms = doc_vectors.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    scaled_length = F.col("n").cast("decimal(12)") * (ranking.b_percent * n_docs)
    length_norm = (
        100
        - ranking.b_percent
        + F.call_function("div", scaled_length, F.lit(n_terms or 1))
    )
    candidates = doc_vectors.where(F.size("terms") > 0).select(
        "doc_id", length_norm.alias("m"), "terms", "tfs"
    )
    doc_freqs = stage(
        doc_vectors.select(F.explode("terms").alias("term")).groupBy("term").count()
    )

    results = []
    for first in range(
        1, query_vectors.agg(F.zeroifnull(F.max("query"))).first()[0] + 2, block_terms
    ):
        block_queries = query_vectors.where(
            F.col("query").between(first, first + block_terms - 1)
        )
        block = spark.sparkContext.broadcast(
            _collect_query_block(block_queries, doc_freqs, n_docs)
        )
        schema = f"query BIGINT, item_id {id_type}, doc_id BIGINT, score BIGINT"
        results.append(
            stage(
                candidates.mapInArrow(
                    partial(_search_partition, block, first, k, ranking), schema
                )
            )
        )
        block.destroy()
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    ranked = first_rows_per_group(union_all(results), ["query"], order, k)
    return ranked.select("item_id", F.col("place").alias("rank"), "doc_id", "score")


def _build_query_vectors(queries: DataFrame, id_type: str) -> DataFrame:
    """Vectorize the distinct queries. `query` is 1 plus the term count of all preceding vectors."""
    distinct = queries.select("item_id", "text").distinct()
    vectors = distinct.mapInArrow(
        partial(_compute_term_vectors, None), f"item_id {id_type}, {TERM_VECTOR_SCHEMA}"
    )
    extra_columns = {"serial": F.monotonically_increasing_id(), "size": F.size("terms")}
    staged = stage(vectors.where("n > 0").withColumns(extra_columns))
    return stage(with_position(staged, ["serial"], "query", weight="size"))


def _compute_term_vectors(
    vocabulary: Screen | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert each text to its length `n`, `terms` and term frequencies `tfs`.

    If `vocabulary` is given, keep only the terms that pass that Bloom filter.
    """
    for batch in slice_batches(batches):
        words = Words([text.translate(TERM_BYTES) for text in as_bytes(batch["text"])])
        hashes = words.hashes.view(np.int64)
        row_indices = words.owners
        if vocabulary is not None:
            mask = vocabulary.admits(hashes)
            hashes = hashes[mask]
            row_indices = row_indices[mask]
        unique_hashes, inverse = np.unique(hashes, return_inverse=True)
        row_term_keys, tfs = np.unique(row_indices << 32 | inverse, return_counts=True)
        sizes = np.bincount(row_term_keys >> 32, minlength=batch.num_rows)
        terms = lists(unique_hashes[row_term_keys & 0xFFFFFFFF], sizes)
        columns = [batch[0], words.counts, terms, lists(tfs.astype(np.int32), sizes)]
        yield pa.record_batch(columns, [batch.column_names[0], "n", "terms", "tfs"])


def _collect_query_block(
    block_queries: DataFrame, doc_freqs: DataFrame, n_docs: int
) -> _QueryBlock:
    """Collect a query block to the driver, assigning term IDs by descending document frequency."""
    query_terms = block_queries.select(F.explode("terms").alias("term"))
    block_freqs = (
        doc_freqs.join(F.broadcast(query_terms), "term", "semi")
        .toArrow()
        .sort_by("term")
    )
    rows = block_queries.select("item_id", "terms", "tfs").toArrow()
    hashes, inverse = np.unique(flatten_list_column(rows["terms"]), return_inverse=True)
    doc_counts = np.append(block_freqs["count"].to_numpy(), 0)[
        find_sorted_indices(block_freqs["term"].to_numpy(), hashes)
    ]
    term_ids = np.argsort(np.argsort(-doc_counts, kind="stable"))
    idfs = [
        math.floor(1000 * math.log((2 * n_docs + 2) / (2 * n + 1)))
        for n in doc_counts.tolist()
    ]
    weights = np.array(idfs, np.int64)[inverse] * flatten_list_column(rows["tfs"])
    sizes = pc.list_value_length(rows["terms"]).to_numpy()
    queries = Queries(
        np.arange(len(sizes)),
        sizes,
        lengths_to_bounds(sizes)[:-1],
        term_ids[inverse],
        weights,
    )
    return _QueryBlock(queries, rows["item_id"].combine_chunks(), hashes, term_ids)


def _search_partition(
    shared: Broadcast,
    first: int,
    k: int,
    ranking: BM25,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the partition's top `k` documents for each query in the broadcast block.

    Top-k state carries over between trees, so later trees are pruned more aggressively.
    """
    block = shared.value
    search = TopKSearch(block.queries, len(block.hashes), k, ranking)
    for batch in batches:
        term_offsets = lengths_to_bounds(
            pc.list_value_length(batch["terms"]).to_numpy()
        )[:-1]
        starts = run_starts(term_offsets // TREE_TERMS)
        for start, length in zip(starts, np.diff(starts, append=batch.num_rows)):
            if leaves := _build_leaves(block, batch.slice(start, length)):
                search.walk(build_tree(leaves, len(block.hashes)))
    if results := search.results():
        query_indices, doc_ids, scores = map(list, zip(*results))
        yield pa.record_batch(
            {
                "query": np.add(query_indices, first),
                "item_id": block.item_ids.take(query_indices),
                "doc_id": pa.array(doc_ids, pa.int64()),
                "score": scores,
            }
        )


def _build_leaves(block: _QueryBlock, vectors: pa.RecordBatch) -> list[Node]:
    """Build a leaf per document containing any of the block's terms, keeping only those terms."""
    indices = find_sorted_indices(block.hashes, flatten_list_column(vectors["terms"]))
    sizes = pc.list_value_length(vectors["terms"]).to_numpy()
    row_indices = np.repeat(np.arange(vectors.num_rows), sizes)[indices >= 0]
    term_ids = block.numbers[indices[indices >= 0]]
    order = np.argsort(row_indices << 32 | term_ids)
    term_ids, tfs = (
        term_ids[order],
        flatten_list_column(vectors["tfs"])[indices >= 0][order],
    )
    bounds = np.searchsorted(row_indices, np.arange(vectors.num_rows + 1)).tolist()
    rows = zip(
        vectors["doc_id"].to_pylist(), vectors["m"].to_pylist(), bounds, bounds[1:]
    )
    return [
        Node.leaf(doc_id, length_norm, term_ids[start:end], tfs[start:end])
        for doc_id, length_norm, start, end in rows
        if start < end
    ]

"""Partition a corpus's distinct texts into size-bounded blocks and count their keys globally.

The deduplication operators derive a key from every few words and need each key's corpus-wide
frequency. One row per key would shuffle several times the corpus size. Instead, each block counts
its own keys and shuffles them as arrays at four bytes per key, and only the counts of repeated keys
are sent back. A key that occurs in every text costs one entry per block, as in any partial aggregate.

No task receives from more than `FAN_IN` senders. With more blocks, counts are tree-aggregated
through relays, each merging a subset of senders for a subset of buckets. This prevents a hot key
from overloading any task and keeps the arrays long regardless of the number of buckets.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from halfstar.llm.batches import (
    Texts,
    as_bytes,
    flatten_list_column,
    lists,
    slice_batches,
)
from halfstar.llm.shipping import ship_package
from halfstar.llm.words import find_sorted_indices, run_starts
from halfstar.operators.skew import Lookup
from halfstar.runtime.parallel import get_shuffle_partitions
from halfstar.runtime.scratch import stage

BLOCK_BYTES = 8 << 20
# Blocks may shrink to this size to spread the work over more shuffle partitions.
MIN_BLOCK_BYTES = 256 << 10
ROW_BYTES = 64
CORPUS_BYTES_PER_FILE = 64 << 20
# With 8 MB blocks, no relays are needed up to 32 GB, and one relay level covers up to 128 TB.
FAN_IN = 1 << 12
LOWER_HALF = 0xFFFFFFFF
# An address packs its first bucket into the high 32 bits, and the block index (or the relay index
# for those buckets) into the low 32 bits. `offsets` holds each key's bucket relative to the
# receiver's first bucket, and is empty when all offsets are zero.
KEY_COUNTS = """
    sender BIGINT, receiver BIGINT, keys ARRAY<INT>, offsets ARRAY<INT>, counts ARRAY<INT>
"""


def fingerprint(text: Column | str = "text") -> Column:
    """Return a 16-byte content hash of a text, treating null as the empty string."""
    return F.substring(F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256)), 1, 16)


def stage_summary(corpus_bytes: int, rows: DataFrame) -> DataFrame:
    """Stage a table much smaller than the corpus, repartitioning if needed to avoid small files."""
    n_files = corpus_bytes // CORPUS_BYTES_PER_FILE + 1
    needs_repartition = n_files < get_shuffle_partitions(rows.sparkSession) / 2
    return stage(rows.repartition(n_files) if needs_repartition else rows)


@dataclass(frozen=True)
class KeyFrequencies:
    """Corpus-wide frequencies of the keys in one block.

    Keys are identified by their bucket plus 32 hash bits. Counts are never underestimated and are
    consistent across blocks, but collisions inflate them for about one key in ten thousand.
    """

    n_buckets: int
    repeated: np.ndarray
    counts: np.ndarray

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Look up the corpus-wide count of each key."""
        return np.append(self.counts, 1)[
            find_sorted_indices(self.repeated, _to_bucketed_keys(keys, self.n_buckets))
        ]


@dataclass(frozen=True)
class TextBlocks:
    """A corpus hash-partitioned into blocks by fingerprint.

    `members` holds the `doc_id` and `fingerprint` of every document, and `rows` holds the texts.
    Block functions receive a deduplicated table with `block`, `fingerprint`, `text`, the smallest
    `doc_id` for that text, and `slot`, the text's index within the block.
    """

    members: DataFrame
    rows: DataFrame
    n_blocks: int
    n_bytes: int

    @classmethod
    def of(cls, docs: DataFrame, identity: Column | None = None) -> "TextBlocks":
        """Partition documents into blocks. `identity` overrides `fingerprint` as the dedup key."""
        ship_package(docs.sparkSession)
        identity = fingerprint() if identity is None else identity
        rows = docs.select(identity.alias("fingerprint"), "doc_id", "text")
        size = F.zeroifnull(F.octet_length("text")) + ROW_BYTES
        members = stage(rows.select("fingerprint", "doc_id", size.alias("size")))
        n_bytes = members.agg(F.zeroifnull(F.sum("size"))).first()[0]
        parallelism = min(
            get_shuffle_partitions(docs.sparkSession), n_bytes // MIN_BLOCK_BYTES
        )
        n_blocks = max(1, parallelism, n_bytes // BLOCK_BYTES)

        # Duplicates hash to the same block. Deduplicate large groups first to avoid shuffle skew.
        groups = members.groupBy("fingerprint").agg(
            F.sum("size").alias("size"), F.count("*")
        )
        large_groups = groups.where(
            (groups.size > n_bytes // n_blocks // 2) & (groups[2] > 1)
        )
        hot_keys = Lookup(stage(large_groups.select("fingerprint")), "fingerprint")
        if not hot_keys.rows.isEmpty():
            deduped = hot_keys.join(rows, "semi", like=members).groupBy("fingerprint")
            deduped = deduped.agg(
                F.min("doc_id").alias("doc_id"), F.first("text").alias("text")
            )
            rows = hot_keys.join(rows, "anti", like=members).unionByName(deduped)
        block = F.pmod(F.xxhash64("fingerprint"), F.lit(n_blocks))
        return cls(
            members.drop("size"), rows.withColumn("block", block), n_blocks, n_bytes
        )

    def with_notes(
        self,
        notes: DataFrame,
        block_fn: Callable[[pa.Table, pa.Table], Iterable[dict]],
        schema: str,
    ) -> DataFrame:
        """Cogroup the texts with the side input `notes` by `block` and apply `block_fn` to each.

        `block_fn` yields any number of batches, each a dict of columns matching `schema`.
        """
        arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

        def process_block(rows: pa.Table, block_notes: pa.Table) -> pa.Table:
            tables = [
                pa.table(batch, arrow_schema)
                for batch in block_fn(_deduplicate_rows(rows), block_notes)
            ]
            return pa.concat_tables([arrow_schema.empty_table(), *tables])

        cogrouped = self.rows.groupBy("block").cogroup(notes.groupBy("block"))
        return cogrouped.applyInArrow(process_block, schema)

    def with_frequencies(
        self,
        key_fn: Callable[[Texts], np.ndarray],
        block_fn: Callable[[pa.Table, KeyFrequencies], Iterable[dict]],
        schema: str,
    ) -> DataFrame:
        """Count the hashed keys from `key_fn` over all distinct texts, then run `block_fn` per block."""
        n_buckets = self.n_blocks
        shuffle = _ShuffleStage(self.n_blocks, FAN_IN)

        def count_keys(rows: pa.Table) -> pa.Table:
            keys = [
                key_fn(as_bytes(batch["text"]))
                for batch in slice_batches([_deduplicate_rows(rows)])
            ]
            keys = _to_bucketed_keys(np.concatenate(keys), n_buckets)
            return shuffle.send(
                rows["block"][0].as_py(), *np.unique(keys, return_counts=True)
            )

        def apply_with_counts(texts: pa.Table, notes: pa.Table) -> Iterator[dict]:
            return block_fn(
                texts,
                KeyFrequencies(
                    n_buckets, *_unpack_key_counts(notes.sort_by("receiver"))
                ),
            )

        repeated_keys = shuffle.totals(
            self.rows.groupBy("block").applyInArrow(count_keys, KEY_COUNTS)
        )
        return self.with_notes(
            repeated_keys.withColumnRenamed("sender", "block"),
            apply_with_counts,
            schema,
        )


@dataclass(frozen=True)
class _ShuffleStage:
    """One shuffle in the tree aggregation, where a key may come from up to `n_senders` senders."""

    n_senders: int
    fan_in: int

    @property
    def n_receivers(self) -> int:
        """Number of receivers a key is still spread over, and of buckets each receiver handles."""
        return -(-self.n_senders // self.fan_in)

    def send(self, sender: int, keys: np.ndarray, counts: np.ndarray) -> pa.Table:
        """Pack a sender's sorted keys and their counts into one row per receiver."""
        first_buckets = (keys >> 32) // self.n_receivers * self.n_receivers
        receivers = first_buckets << 32 | (sender & LOWER_HALF) // self.fan_in
        return _pack_key_counts(np.full(len(keys), sender), receivers, keys, counts)

    def totals(self, partial_counts: DataFrame) -> DataFrame:
        """Replace partial counts with corpus-wide totals, keeping only repeated keys."""
        by_receiver = partial_counts.groupBy("receiver")
        if self.n_receivers == 1:
            return by_receiver.applyInArrow(_reply_with_repeated_keys, KEY_COUNTS)
        next_stage = _ShuffleStage(self.n_receivers, self.fan_in)

        def merge_and_forward(rows: pa.Table) -> pa.Table:
            keys, sums, _ = _sum_counts_by_key(rows)
            return next_stage.send(rows["receiver"][0].as_py(), keys, sums)

        answers = next_stage.totals(
            by_receiver.applyInArrow(merge_and_forward, KEY_COUNTS)
        )
        return by_receiver.cogroup(answers.groupBy("sender")).applyInArrow(
            _relay_replies, KEY_COUNTS
        )


def _deduplicate_rows(rows: pa.Table) -> pa.Table:
    order = pc.sort_indices(
        rows, [("fingerprint", "ascending"), ("doc_id", "ascending")]
    )
    group_starts = run_starts(rows["fingerprint"].take(order).to_numpy())
    return rows.take(order.take(group_starts)).append_column(
        "slot", pa.array(np.arange(len(group_starts)))
    )


def _to_bucketed_keys(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """Replace the high 32 bits of each hash with the bucket index derived from them."""
    buckets = (keys >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)
    return buckets.view(np.int64) << 32 | keys.view(np.int64) & LOWER_HALF


def _sum_counts_by_key(rows: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a receiver's unique keys, their summed counts, and each entry's index into them."""
    keys, counts = _unpack_key_counts(rows)
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return unique_keys, np.minimum(np.bincount(inverse, counts), 2**31 - 1), inverse


def _reply_with_repeated_keys(rows: pa.Table) -> pa.Table:
    """Build the reply of a final-stage receiver, which holds all counts for its bucket."""
    _, sums, inverse = _sum_counts_by_key(rows)
    return _build_reply(rows, sums[inverse])


def _relay_replies(rows: pa.Table, answers: pa.Table) -> pa.Table:
    """Build a relay's reply to its senders from the totals returned by the next stage."""
    repeated_keys, totals = _unpack_key_counts(answers.sort_by("receiver"))
    return _build_reply(
        rows,
        np.append(totals, 1)[
            find_sorted_indices(repeated_keys, _unpack_key_counts(rows)[0])
        ],
    )


def _build_reply(rows: pa.Table, totals: np.ndarray) -> pa.Table:
    is_repeated = totals > 1
    sizes = pc.list_value_length(rows["keys"]).to_numpy()
    addresses = (
        np.repeat(rows[name].to_numpy(), sizes)[is_repeated]
        for name in ("sender", "receiver")
    )
    return _pack_key_counts(
        *addresses, _unpack_key_counts(rows)[0][is_repeated], totals[is_repeated]
    )


def _pack_key_counts(
    senders: np.ndarray, receivers: np.ndarray, keys: np.ndarray, counts: np.ndarray
) -> pa.Table:
    group_starts = np.union1d(run_starts(senders), run_starts(receivers))
    sizes = np.diff(group_starts, append=len(keys))
    offsets = ((keys >> 32) - (receivers >> 32)).astype(np.int32)
    has_offsets = np.maximum.reduceat(offsets, group_starts) > 0
    return pa.table(
        {
            "sender": senders[group_starts],
            "receiver": receivers[group_starts],
            "keys": lists(keys.astype(np.int32), sizes),
            "offsets": lists(
                offsets[np.repeat(has_offsets, sizes)], sizes * has_offsets
            ),
            "counts": lists(counts.astype(np.int32), sizes),
        }
    )


def _unpack_key_counts(rows: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    sizes, n_offsets = (
        pc.list_value_length(rows[name]).to_numpy() for name in ("keys", "offsets")
    )
    buckets = np.repeat(rows["receiver"].to_numpy() >> 32, sizes)
    buckets[np.repeat(n_offsets > 0, sizes)] += flatten_list_column(rows["offsets"])
    return buckets << 32 | flatten_list_column(rows["keys"]).view(
        np.uint32
    ), flatten_list_column(rows["counts"])

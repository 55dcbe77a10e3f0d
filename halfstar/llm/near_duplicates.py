"""Near-duplicate detection using an exact Jaccard similarity join on parity sketches.

1. Sets that differ in at most d shingles differ in at most d sketch segments. Within a size band,
   they must therefore share one of their d + 1 rarest segments. Most texts have that many unique
   segments and are pruned here.
2. The remaining texts are joined on those segments. The most typical text of each segment becomes
   its hub, so any two matching texts share at least one hub.
3. Each text is verified against its closest hub by sketch distance. This connects a group of
   duplicates in linear time.
4. Only unmatched texts, those still outside a hub's component, are compared with the hub's other
   texts, each pair under one hub. Counting the shingles unique to each text prunes most of these
   comparisons, for example among pages generated from the same template.

Tiles first compare bit sketches, computed once per text. A full text is shuffled to a tile for
verification only if it has a candidate there that passes the Hamming filter and is not yet
connected to it.
"""

from collections import Counter
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, chain, count, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from halfstar.llm.batches import Texts, as_bytes, lists, slice_batches
from halfstar.llm.blocks import KeyFrequencies, TextBlocks, fingerprint, stage_summary
from halfstar.llm.parity import Similarity, bit_sketch, fold_sketches, hamming_distances
from halfstar.llm.words import lengths_to_bounds, mix64
from halfstar.operators.components import choose_groups, contract_edges
from halfstar.operators.skew import Lookup
from halfstar.runtime.scratch import stage

# Target number of shingles on each side of a tile. Each text counts as at least `MIN_LOAD`.
TILE_SHINGLES = 1 << 18
MIN_LOAD = 256
# Probes are compared with targets. SETTLED marks targets that never act as probes.
PROBE, TARGET, SETTLED = range(3)
TEXTS_AT_ONCE = 128
EDGES_PER_TASK = 500_000
NO_KEYS = np.zeros(0, np.uint64)

MaterializeFn = Callable[[DataFrame], DataFrame]

SCREENED = "tile STRING, node BIGINT, role BIGINT, root BIGINT, slack BIGINT"
LINKS = "a BIGINT, b BIGINT, root_a BIGINT, root_b BIGINT"
SKETCHED = """
    node BIGINT, fingerprint BINARY, first_id BIGINT, n_shingles BIGINT,
    oddness DOUBLE, keys ARRAY<BIGINT>, sketch BINARY, text BINARY
"""


@dataclass(frozen=True)
class NearDuplicateResult:
    """Result of the near-duplicate join.

    `members` maps documents to their `fingerprint`, `texts` has one row per distinct text, and
    `edges` has enough verified matches, as pairs of `node` ids, to connect every duplicate class.
    """

    members: DataFrame
    texts: DataFrame
    edges: DataFrame

    def classes(self) -> DataFrame:
        """Return `doc_id`, `n_shingles` and `component_id`, the smallest id in the same class."""
        text_components = self.texts.select("fingerprint", "n_shingles", "component_id")
        rows = Lookup(text_components, "fingerprint").join(self.members)
        component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
            rows.doc_id
        )
        return rows.select("doc_id", "n_shingles", component.alias("component_id"))

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Filter the join's input `docs` to the first row of each class and all rows without words.

        Rows are ordered by id with nulls last, and ties are broken by the other columns.
        """
        tiebreaker = F.to_json(F.struct("*").dropFields("text"))
        sort_key = F.struct(docs.doc_id.isNull(), docs.doc_id, tiebreaker)
        has_words = F.coalesce(docs.text.rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
        distinct_docs = docs.where(has_words).groupBy(
            fingerprint().alias("fingerprint")
        )
        distinct_docs = distinct_docs.agg(
            F.min_by(F.struct("*"), sort_key).alias("doc")
        )
        leaders = self.texts.where("node = leader").select("fingerprint")
        deduplicated = distinct_docs.join(leaders, "fingerprint", "semi").select(
            "doc.*"
        )
        return deduplicated.union(docs.where(~has_words))


def join_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    tile_shingles: int = TILE_SHINGLES,
) -> NearDuplicateResult:
    """Match documents that meet the similarity threshold and group them into connected components.

    Nothing is capped or sampled, and `tile_shingles` does not affect the result. Null texts and
    texts without words never match. Repeated rows are exact duplicates. Rows with a null id match
    normally but never supply a class id. Other columns are ignored, and empty input gives empty
    results.
    """
    blocks = TextBlocks.of(docs)

    def extract_keys(texts: Texts) -> np.ndarray:
        return _compute_segment_keys(similarity, similarity.sets(texts))[0]

    texts = stage(
        blocks.with_frequencies(
            extract_keys, partial(_select_rarest_keys, similarity), SKETCHED
        )
    )
    candidates = texts.where("text IS NOT NULL")
    materialize = partial(stage_summary, blocks.n_bytes)
    sketch_lookup, text_lookup = (
        Lookup(candidates["node", name], "node") for name in ("sketch", "text")
    )
    comparator = _TiledComparator(
        similarity, tile_shingles, sketch_lookup, text_lookup, materialize
    )
    edges, roots = comparator.connect(_assign_nodes_to_hubs(candidates, materialize))
    return NearDuplicateResult(
        blocks.members, _assign_duplicate_classes(texts, roots, materialize), edges
    )


def _compute_segment_keys(
    similarity: Similarity, shingle_sets: list[np.ndarray]
) -> tuple[np.ndarray, list[tuple]]:
    """Return all segment keys, and a (set index, max difference, key slice) tuple per sketch."""
    set_bands = [
        (i, *band)
        for i, shingles in enumerate(shingle_sets)
        for band in similarity.bands(len(shingles))
    ]
    keys = [similarity.segment_keys(shingle_sets[i], band) for i, band, _ in set_bands]
    bounds = lengths_to_bounds([len(sketch_keys) for sketch_keys in keys]).tolist()
    key_slices = map(slice, bounds, bounds[1:])
    sketches = [
        (i, max_diff, key_slice)
        for (i, _, max_diff), key_slice in zip(set_bands, key_slices)
    ]
    return mix64(np.concatenate([NO_KEYS, *keys])), sketches


def _select_rarest_keys(
    similarity: Similarity, block: pa.Table, frequencies: KeyFrequencies
) -> Iterator[dict]:
    """Yield the shared keys among each text's rarest, and `oddness`, its mean inverse key count."""
    for batch in slice_batches([block]):
        texts = as_bytes(batch["text"])
        shingle_sets = similarity.sets(texts)
        keys, sketches = _compute_segment_keys(similarity, shingle_sets)
        counts = frequencies.of(keys)
        join_keys, rarity = [NO_KEYS] * len(texts), np.ones(len(texts))
        for text_idx, max_diff, key_slice in sketches:
            n_unique = np.count_nonzero(counts[key_slice] == 1)
            if n_unique <= max_diff:
                rarest = np.lexsort((keys[key_slice], counts[key_slice]))[
                    n_unique : max_diff + 1
                ]
                join_keys[text_idx] = np.concatenate(
                    [join_keys[text_idx], keys[key_slice][rarest]]
                )
                rarity[text_idx] = np.mean(1 / counts[key_slice])
        yield {
            "node": batch["block"].to_numpy() << 32 | batch["slot"].to_numpy(),
            "fingerprint": batch["fingerprint"],
            "first_id": batch["doc_id"],
            "n_shingles": [len(shingles) for shingles in shingle_sets],
            "oddness": rarity,
            "keys": lists(
                np.concatenate(join_keys).view(np.int64),
                [len(text_keys) for text_keys in join_keys],
            ),
            "sketch": [
                bit_sketch(shingles) if len(text_keys) else None
                for shingles, text_keys in zip(shingle_sets, join_keys)
            ],
            "text": [
                text if len(text_keys) else None
                for text, text_keys in zip(texts, join_keys)
            ],
        }


def _assign_nodes_to_hubs(
    candidates: DataFrame, materialize: MaterializeFn
) -> DataFrame:
    """Return distinct (hub, node, n_shingles) rows pairing each node with the hubs of its keys."""
    node_keys = candidates.select(
        "node", "oddness", "n_shingles", F.explode("keys").alias("key")
    )
    hub = F.min_by("node", F.floor(F.col("oddness") * 2**20) * 2**40 + F.hash("node"))
    buckets = node_keys.groupBy("key").agg(hub.alias("hub"), F.count("*").alias("n"))
    hubs = Lookup(materialize(buckets.where("n > 1").drop("n")), "key")
    return materialize(
        hubs.join(node_keys, "inner").select("hub", "node", "n_shingles").distinct()
    )


@dataclass(frozen=True)
class _TiledComparator:
    """Compares nodes in tiles of about `size` shingles per side."""

    similarity: Similarity
    size: int
    sketches: Lookup
    texts: Lookup
    store: MaterializeFn

    def connect(self, hub_members: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return enough edges (a, b) to connect all matching nodes that share a hub.

        Also return each `node` with the `root` that identifies its connected component.
        """
        edges = self._verify(self._closest_hubs(hub_members))
        roots = _merge_components(
            self.texts.rows.selectExpr("node", "node AS root"), edges, self.store
        )
        grids = self._open_grids(Lookup(roots, "node").join(hub_members))
        if grids is not None:
            new_edges = self._verify(self._screen(grids))
            edges = edges.union(new_edges)
            roots = _merge_components(roots, new_edges, self.store)
        return edges.select("a", "b"), roots

    def _closest_hubs(self, hub_members: DataFrame) -> DataFrame:
        """Prefilter nodes against their hubs, keeping each target only in its highest-slack tile."""
        columns = {
            "grid": hub_members.hub,
            "role": F.when(hub_members.node == hub_members.hub, PROBE).otherwise(
                SETTLED
            ),
            "root": hub_members.node,
            "earlier": F.array().cast("array<bigint>"),
        }
        candidates = self._screen(hub_members.withColumns(columns))
        closest = F.max_by(F.struct("*"), F.struct("slack", "tile")).alias("closest")
        targets = (
            candidates.where(candidates.role != PROBE)
            .groupBy("node")
            .agg(closest)
            .select("closest.*")
        )
        return self.store(candidates.where(candidates.role == PROBE).union(targets))

    def _open_grids(self, members: DataFrame) -> DataFrame | None:
        """Return probes and targets for hubs with unmatched nodes, or None if there are none.

        `earlier` lists the node's other such hubs that have a smaller id.
        """
        hubs = members.groupBy("hub").agg(
            F.max(F.when(F.col("node") == F.col("hub"), F.col("root"))).alias("home"),
            (F.min("root") < F.max("root")).alias("open"),
            (self._n_tiles(F.lit(True)) > 1).alias("large"),
        )
        hubs = Lookup(self.store(hubs.where("open").drop("open")), "hub")
        n_unresolved, n_large = hubs.measure_with(F.count("*"), F.count_if("large"))
        if not n_unresolved:
            return None
        node_hubs = F.collect_list("hub").over(Window.partitionBy("node"))
        members = hubs.join(members, "inner").withColumn("earlier", node_hubs)
        columns = {
            "role": F.when(F.col("root") == F.col("home"), SETTLED).otherwise(TARGET),
            "earlier": F.filter("earlier", lambda hub: hub < F.col("hub")),
            "grid": F.col("hub").cast("string"),
        }
        members = self.store(members.withColumns(columns).drop("home", "large"))
        # Counting shared shingles shuffles the texts, which is only worthwhile for a large hub.
        if n_large:
            return self._stray_grids(members)
        return members.union(
            members.where(members.role == TARGET).withColumn("role", F.lit(PROBE))
        )

    def _stray_grids(self, members: DataFrame) -> DataFrame:
        """Return unmatched nodes as probes, and their possible matches in the same hub as targets.

        A shingle unique to one text adds to its difference from every other text. In any matching
        pair, at least one text is therefore `plain`: its unique shingles use at most its half of
        the allowed difference. A text's shared shingle count also caps the size of its matches at
        `reach`.
        """
        size = F.col("n_shingles")
        percent = self.similarity.percent
        max_match_size = F.col("n_shared") * (100 + percent) / percent - size
        with_counts = self._shared_shingles(members).join(members)
        members = self.store(
            with_counts.withColumns(
                {"reach": max_match_size, "plain": max_match_size >= size}
            )
        )

        grid = F.concat_ws(":", "hub", "plain")
        probes = members.where(members.role == TARGET)
        probes = probes.withColumns({"grid": grid, "role": F.lit(PROBE)})
        size_limits = Lookup(
            stage(probes.groupBy("grid").agg(F.max("reach").alias("reach"))), "grid"
        )
        # Every text is a target for `plain` probes. Only `plain` texts are targets for the rest.
        replicated = members.withColumn(
            "plain", F.expr("explode(array_distinct(array(true, !plain)))")
        )
        targets = size_limits.join(replicated.withColumn("grid", grid), "inner")
        return probes.unionByName(targets.where("n_shingles <= reach"))

    def _shared_shingles(self, members: DataFrame) -> Lookup:
        """Compute `n_shared`, an upper bound on the shingles a `node` shares with other members."""
        to_shingle_sets = self.similarity.sets

        def extract_shingles(texts: Texts) -> np.ndarray:
            return np.concatenate(to_shingle_sets(texts))

        def count_shared(
            block: pa.Table, frequencies: KeyFrequencies
        ) -> Iterator[dict]:
            for batch in slice_batches([block]):
                shingle_sets = to_shingle_sets(as_bytes(batch["text"]))
                cumulative_shared = lengths_to_bounds(
                    frequencies.of(np.concatenate(shingle_sets)) > 1
                )
                bounds = lengths_to_bounds([len(shingles) for shingles in shingle_sets])
                yield {
                    "node": batch["doc_id"],
                    "n_shared": np.diff(cumulative_shared[bounds]),
                }

        texts = self.store(
            self.texts.rows.join(members, "node", "semi").toDF("doc_id", "text")
        )
        blocks = TextBlocks.of(texts, identity=texts.doc_id)
        shared_counts = blocks.with_frequencies(
            extract_shingles, count_shared, "node BIGINT, n_shared BIGINT"
        )
        return Lookup(self.store(shared_counts), "node")

    def _n_tiles(self, side: Column) -> Column:
        """Return an aggregate of the tiles needed for the rows matching `side`, or null if none."""
        return F.ceil(
            F.sum(F.when(side, F.greatest("n_shingles", F.lit(MIN_LOAD)))) / self.size
        )

    def _screen(self, members: DataFrame) -> DataFrame:
        """Run `_prefilter_tile_pairs`, with each probe-target pair of a `grid` in exactly one tile."""
        sides = {"row": F.col("role") == PROBE, "column": F.col("role") != PROBE}
        grid_shape = [self._n_tiles(side).alias(name) for name, side in sides.items()]
        assigned = Lookup(
            self.store(members.groupBy("grid").agg(*grid_shape).dropna()), "grid"
        )
        assigned = self.sketches.join(
            assigned.join(members, "inner"), "inner", like=members
        )
        for name, side in sides.items():
            hash_bucket = F.array(F.pmod(F.xxhash64("node"), F.col(name)))
            tile_indices = F.when(side, hash_bucket).otherwise(
                F.sequence(F.lit(0), F.col(name) - 1)
            )
            assigned = assigned.withColumn(name, F.explode(tile_indices))
        tile = F.concat_ws(":", "grid", *sides).alias("tile")
        tiles = assigned.select(
            tile, "node", "role", "root", "n_shingles", "earlier", "sketch"
        )
        return self._in_tiles(tiles, _prefilter_tile_pairs, SCREENED)

    def _verify(self, candidates: DataFrame) -> DataFrame:
        """Run `_find_tile_edges` on each tile. This is the only step that shuffles texts to tiles."""
        tiles = self.texts.join(candidates, "inner").select(
            "tile", "node", "role", "root", "text"
        )
        return self._in_tiles(tiles, _find_tile_edges, LINKS)

    def _in_tiles(self, tiles: DataFrame, tile_fn: Callable, schema: str) -> DataFrame:
        """Apply `tile_fn` to each tile's rows, probes first. The large payload column must be last."""
        process_tile = partial(tile_fn, self.similarity)
        payload_column = tiles.columns[-1]
        output_columns = StructType.fromDDL(schema).names

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            slices = slice_batches(batches, payload_column)
            rows = (row for batch in slices for row in zip(*batch.to_pydict().values()))
            results = (
                row
                for _, tile in groupby(rows, itemgetter(0))
                for row in process_tile(tile)
            )
            for chunk in batched(results, 10_000):
                yield pa.record_batch(list(map(list, zip(*chunk))), output_columns)

        sorted_tiles = tiles.repartition("tile").sortWithinPartitions(
            "tile", "role", "node"
        )
        return self.store(sorted_tiles.mapInArrow(process_partition, schema))


def _prefilter_tile_pairs(
    similarity: Similarity, rows: Iterator[tuple]
) -> Iterator[tuple]:
    """Yield the distinct nodes of unresolved pairs that pass the sketch distance filter.

    `slack` is a node's largest margin between the allowed difference and the Hamming distance.
    """
    tiles, *numeric_columns, earlier, sketches = zip(*rows)
    nodes, roles, roots, sizes = np.array(numeric_columns)
    n_probes = np.count_nonzero(roles == PROBE)
    hub_masks = _build_hub_bitmasks(earlier)
    probes = np.s_[:n_probes, None]
    targets = np.s_[n_probes:]
    # A pair of unmatched nodes appears twice, so compare it only when the probe has the lower id.
    is_canonical = (roles[targets] == SETTLED) | (nodes[probes] < nodes[targets])
    is_unresolved = (roots[probes] != roots[targets]) & (
        hub_masks[probes] & hub_masks[targets] == 0
    )
    probe_idx, target_idx = np.nonzero(is_canonical & is_unresolved)
    target_idx = target_idx + n_probes
    slack = similarity.max_difference(sizes[probe_idx], sizes[target_idx])
    slack -= hamming_distances(fold_sketches(sketches), probe_idx, target_idx)
    max_slack = np.full(len(nodes), -1)
    passed = slack >= 0
    for endpoints in (probe_idx, target_idx):
        np.maximum.at(max_slack, endpoints[passed], slack[passed])
    candidate_idx = np.flatnonzero(max_slack >= 0)
    for i in candidate_idx[np.unique(nodes[candidate_idx], return_index=True)[1]]:
        yield tiles[0], nodes[i], roles[i], roots[i], max_slack[i]


def _build_hub_bitmasks(earlier: Sequence[list[int]]) -> np.ndarray:
    """Encode each node's membership in the tile's 64 most common earlier hubs as a bitmask.

    Pairs that share a bit are already covered by that hub.
    """
    top_hubs = Counter(chain.from_iterable(earlier)).most_common(64)
    hub_bits = {hub: 1 << rank for rank, (hub, _) in enumerate(top_hubs)}
    return np.array(
        [sum(hub_bits.get(hub, 0) for hub in node_hubs) for node_hubs in earlier],
        np.uint64,
    )


def _find_tile_edges(similarity: Similarity, rows: Iterator[tuple]) -> Iterator[tuple]:
    """Yield enough verified edges to connect each probe to all of its matches in the tile."""
    _, nodes, roles, roots, texts = zip(*rows)
    if len(nodes) < 2:
        return
    shingle_sets = [
        shingles
        for chunk in batched(texts, TEXTS_AT_ONCE)
        for shingles in similarity.sets(chunk)
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    components = np.array(roots)
    band = int(sizes.max() - 1).bit_length()
    sketches = np.stack(
        [similarity.parities(shingles, band) for shingles in shingle_sets]
    )
    for probe in range(roles.count(PROBE)):
        targets = probe + np.flatnonzero(components[probe:] != components[probe])
        distances = hamming_distances(sketches, np.full(len(targets), probe), targets)
        for target in targets[
            distances <= similarity.max_difference(sizes[probe], sizes[targets])
        ]:
            if components[target] != components[probe] and similarity.links(
                shingle_sets[probe], shingle_sets[target]
            ):
                components[components == components[probe]] = components[target]
                yield nodes[probe], nodes[target], roots[probe], roots[target]


def _assign_duplicate_classes(
    texts: DataFrame, roots: DataFrame, materialize: MaterializeFn
) -> DataFrame:
    """Add `component_id`, the smallest id in each text's class, and `leader`, the node with that id."""
    texts = texts.select("node", "fingerprint", "first_id", "n_shingles")
    with_roots = texts.join(roots, "node", "left")
    with_roots = materialize(with_roots.withColumn("root", F.coalesce("root", "node")))
    first_member = F.min(F.struct(F.col("first_id").isNull(), "first_id", "node"))
    classes = with_roots.groupBy("root").agg(
        first_member.alias("first"), F.count("*").alias("n")
    )
    classes = Lookup(
        materialize(classes.where("n > 1").select("root", "first")), "root"
    )
    columns = {
        "component_id": F.coalesce("first.first_id", "first_id"),
        "leader": F.coalesce("first.node", "node"),
    }
    return materialize(
        classes.join(with_roots).withColumns(columns).drop("root", "first")
    )


def _merge_components(
    roots: DataFrame, new_edges: DataFrame, materialize: MaterializeFn
) -> DataFrame:
    """Merge the components connected by `new_edges` and return the updated `root` of each `node`."""
    edges = new_edges.select("root_a", "root_b").toDF("a", "b")
    seeds = count()
    while n_edges := edges.count():
        # Coalesce, because the more edges a task holds, the more it can contract per iteration.
        groups = choose_groups(
            edges.coalesce(n_edges // EDGES_PER_TASK + 1), next(seeds)
        )
        with_groups = groups.renamed({"node": "root"}).join(roots)
        roots = materialize(
            with_groups.select("node", F.coalesce("group", "root").alias("root"))
        )
        edges = contract_edges(edges, groups)
    return roots

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from halfstar.llm.fptree import BM25, Node, Queries, TopKSearch, build_tree
from halfstar.llm.search import search_documents
from halfstar.llm.words import lengths_to_bounds
from halfstar.runtime.frames import create_literal_df
from tests.llm.corpora import EDGE_CASE_TEXTS, make_docs_df, numbered, prose
from tests.support import collect_sorted, session_settings, sort_rows

N_TERMS = 6
VECTORS = st.dictionaries(st.integers(0, N_TERMS - 1), st.integers(1, 3), min_size=1)


def extract_terms(text):
    lowered = (text or "").encode().lower().decode()
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def reference_search(docs, items, k=20, k1=12, b=25):
    vectors = [
        (doc_id, tfs) for doc_id, text in docs if (tfs := Counter(extract_terms(text)))
    ]
    doc_freqs = Counter(term for _, tfs in vectors for term in tfs)
    n_terms = sum(tfs.total() for _, tfs in vectors)
    results = []

    def bm25_score(tfs, terms):
        length_norm = 100 - b + b * tfs.total() * len(vectors) // n_terms
        return sum(
            math.floor(
                1000 * math.log((2 * len(vectors) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * tfs[term] // (1000 * tfs[term] + k1 * length_norm))
            for term in terms
            if term in tfs
        )

    for item_id, text in set(items):
        scored = [
            (doc_id, bm25_score(tfs, extract_terms(text))) for doc_id, tfs in vectors
        ]
        scored.sort(key=lambda row: (-row[1], row[0] is None, row[0]))
        results += [
            (item_id, rank, *row)
            for rank, row in enumerate(scored[:k], 1)
            if row[1] > 0
        ]
    return sort_rows(results)


def make_items_df(spark, rows):
    items_df = create_literal_df(spark, rows, "item_id STRING, text STRING")
    return items_df.selectExpr(
        "*", "0 AS doc_id", "0 AS query", "0 AS terms", "0 AS n", "0 AS rank"
    )


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(2)
    texts = [prose(rng, rng.choice([3, 40, 400])) for _ in range(150)]
    edge_cases = [*EDGE_CASE_TEXTS, "Ünï_code ÜNÏ 42x", prose(rng, 30_000)]
    docs = numbered(texts + [texts[0]] * 30 + edge_cases)
    docs += [docs[1], (None, texts[1])]
    query_texts = [
        *(prose(rng, size) for size in (1, 2, 9, 9, 60)),
        texts[0],
        texts[1],
        *EDGE_CASE_TEXTS,
    ]
    items = [(f"q{i}", text) for i, text in enumerate(query_texts)]
    return docs, [
        *items,
        items[2],
        ("q2", "BA ba Ba de"),
        (None, "Ünï 42X"),
        ("new", "unheard"),
    ]


def test_search_matches_brute_force(spark, corpus):
    docs, items = corpus
    results_df = search_documents(
        make_docs_df(spark, docs), make_items_df(spark, items)
    )
    assert results_df.dtypes[1:] == [
        ("rank", "int"),
        ("doc_id", "bigint"),
        ("score", "bigint"),
    ]
    assert collect_sorted(results_df) == reference_search(docs, items)


def test_search_matches_brute_force_with_multiple_blocks_and_trees(spark, corpus):
    docs, items = corpus
    input_dfs = make_docs_df(spark, docs).repartition(3), make_items_df(spark, items)
    n_terms = sum(len(set(extract_terms(text))) for _, text in items)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "11"}
    ):
        results_df = search_documents(
            *input_dfs, 3, BM25(20, 100), block_terms=n_terms // 3
        )
    assert collect_sorted(results_df) == reference_search(docs, items, 3, 20, 100)


@pytest.mark.parametrize(("docs", "items"), [([], [("q", "ba")]), ([(1, "ba")], [])])
def test_empty_input_returns_no_rows(spark, docs, items):
    assert (
        collect_sorted(
            search_documents(make_docs_df(spark, docs), make_items_df(spark, items))
        )
        == []
    )


def leaf(doc_id, length_norm, vector):
    terms, tfs = np.array(sorted(vector.items())).T
    return Node.leaf(doc_id, length_norm, terms, tfs)


def make_searcher(query_vectors, k, n_terms=N_TERMS):
    sizes = np.array([len(vector) for vector in query_vectors])
    terms, weights = np.array(
        [pair for vector in query_vectors for pair in vector.items()]
    ).T
    queries = Queries(
        np.arange(len(sizes)), sizes, lengths_to_bounds(sizes)[:-1], terms, weights
    )
    return TopKSearch(queries, n_terms, k, BM25())


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(0, 9), st.sampled_from([75, 300]), VECTORS), min_size=1
    ),
    st.lists(VECTORS, min_size=1, max_size=4),
    st.integers(1, 4),
)
def test_pruning_never_drops_top_k_documents(docs, query_vectors, k):
    searcher = make_searcher(query_vectors, k)
    searcher.walk(build_tree([leaf(*doc) for doc in docs], N_TERMS))

    def bm25_score(weights, length_norm, tfs):
        return sum(
            weights.get(t, 0) * (10**9 * tf // (1000 * tf + 12 * length_norm))
            for t, tf in tfs.items()
        )

    expected = []
    for query_id, weights in enumerate(query_vectors):
        scored = [
            (-bm25_score(weights, length_norm, tfs), doc_id)
            for doc_id, length_norm, tfs in docs
        ]
        expected += [
            (query_id, doc_id, -score) for score, doc_id in sorted(scored)[:k] if score
        ]
    assert sorted(searcher.results()) == sorted(expected)


def test_documents_share_prefixes_and_low_scoring_subtrees_are_pruned():
    common_term_leaves = [leaf(i, 100, {0: 1, 2 + i: 1}) for i in range(1, 500)]
    root = build_tree([*common_term_leaves, leaf(0, 80, {1: 2})], 600)
    shared_node = max(root.children, key=lambda child: len(child.children))
    assert (len(root.children), len(shared_node.children), root.m, shared_node.m) == (
        2,
        499,
        80,
        100,
    )

    searcher = make_searcher([{0: 1, 1: 50}], 1, 600)
    searcher.walk(root)
    assert [doc_id for _, doc_id, _ in searcher.results()] == [
        0
    ] and searcher.n_bounds == 3


def test_rejects_invalid_parameters(spark):
    with pytest.raises(ValueError):
        BM25(b_percent=101)
    with pytest.raises(ValueError):
        search_documents(make_docs_df(spark, []), make_items_df(spark, []), k=0)

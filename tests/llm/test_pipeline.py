"""All documents in this module, including low-quality text and credentials, are synthetic test data."""

import random

import pytest

import corpus_pipeline
from halfstar.llm.queries import read_corpus_table
from halfstar.runtime.scratch import stage
from tests.llm.corpora import CONFLICTING_COLUMNS, apply_random_edits, prose
from tests.llm.faults import repeated_losses
from tests.support import collect_sorted, write_parquet

DOCUMENTS_SCHEMA = (
    "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"
)
RNG = random.Random(1)
CLEAN_TEXTS = [prose(RNG, RNG.randint(100, 300)) for _ in range(119)] + [
    prose(RNG, 200_000)
]
BENCHMARK_TEXT = prose(RNG, 30)


def write_corpus(data_dir, documents, labels):
    write_parquet(data_dir / "documents.parquet", documents, DOCUMENTS_SCHEMA)
    write_parquet(data_dir / "labels.parquet", labels, "doc_id BIGINT, quality INT")
    write_parquet(
        data_dir / "benchmark.parquet",
        [(0, BENCHMARK_TEXT)],
        "item_id BIGINT, text STRING",
    )
    return str(data_dir)


def run_stages(spark, data_dir):
    docs = read_corpus_table(spark, data_dir).selectExpr(
        "*", *(f"1 AS {column}" for column in CONFLICTING_COLUMNS)
    )
    results = [docs]
    for _, transform in corpus_pipeline.STAGES:
        results.append(stage(transform(spark, results[-1], data_dir)))
    assert all(result.dtypes == docs.dtypes for result in results[:-1])
    return results[1:]


def ids(docs):
    return [doc_id for (doc_id,) in collect_sorted(docs.select("doc_id"))]


def test_each_stage_changes_only_targeted_documents(spark, tmp_path):
    texts = dict(enumerate(CLEAN_TEXTS))
    texts[0] += ' token = "q7Zk2Wm9Xv4Lp8Rt"'
    texts[200] = f"{prose(RNG, 100)} {apply_random_edits(RNG, BENCHMARK_TEXT, 2)}"
    texts |= {300: CLEAN_TEXTS[1], 301: apply_random_edits(RNG, CLEAN_TEXTS[2], 1)}
    texts |= {400 + n: prose(RNG, 100).replace(" ", "### ") for n in range(30)}
    documents = [
        (n, text, None, ["a", "a", None][n % 3], None) for n, text in texts.items()
    ]
    labels = [(n, int(n < 400)) for n in texts]
    data_dir = write_corpus(tmp_path, documents + documents[3:4], labels)
    quality_filtered, deduplicated, decontaminated, redacted, mixed = run_stages(
        spark, data_dir
    )
    assert ids(quality_filtered) == sorted([*range(120), 3, 200, 300, 301])
    assert ids(deduplicated) == [*range(120), 200]
    assert ids(decontaminated) == list(range(120))
    expected_text = f'{CLEAN_TEXTS[0]} token = "[SECRET]"'
    assert collect_sorted(redacted["doc_id", "text", "n_chars"])[0] == (
        0,
        expected_text,
        len(expected_text),
    )
    assert collect_sorted(redacted)[1:] == collect_sorted(decontaminated)[1:]
    assert ids(mixed) != ids(redacted) and set(ids(mixed)) <= set(ids(redacted))
    with repeated_losses(spark):
        assert ids(corpus_pipeline.run(spark, data_dir)) == ids(mixed)


@pytest.mark.parametrize(
    "documents", [[], [(None,) * 5, (None,) * 5, (1, ""), (None, "word")]]
)
def test_handles_empty_and_mostly_null_input(spark, tmp_path, documents):
    *filtered, mixed = run_stages(spark, write_corpus(tmp_path, documents, []))
    assert [docs.count() for docs in filtered] == [len(documents)] * 4
    assert collect_sorted(mixed.select("text")) == [("word",)] * bool(documents)

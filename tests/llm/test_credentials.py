"""All keys and passwords in this module are fake and grant no access."""

import hashlib
import random
import re

from halfstar.llm.credentials import scan_secrets
from tests.llm.corpora import EDGE_CASE_TEXTS, make_docs_df, numbered
from tests.support import collect_sorted, sort_rows

KEYWORD_PATTERN = "(?ai)(password|passwd|secret|token|api_?key)"
REFERENCE_RULES = [
    ("assign", KEYWORD_PATTERN + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]
FRAGMENTS = [
    *"=: \"'é\nx",
    *"Token API_KEY ſecret passwd= AKIA Q7Z2K9W4 0123abcdef45".split(),
]


def make_fake_key(name):
    return hashlib.sha1(name.encode()).hexdigest()


def reference_spans(text):
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in REFERENCE_RULES
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def test_base_spans_match_reference_regexes(spark):
    rng = random.Random(1)
    texts = ["".join(rng.choices(FRAGMENTS, k=60)) for _ in range(600)]
    rows = (
        numbered([*texts, *EDGE_CASE_TEXTS, "𝒳 " * 300_000 + texts[0]])
        + [(None, texts[0])] * 2
    )
    base_spans_expr = (
        "transform(filter(findings, f -> f.base), f -> struct(f.kind, f.start, f.end))"
    )
    actual = collect_sorted(
        scan_secrets(make_docs_df(spark, rows))
        .report()
        .selectExpr("doc_id", base_spans_expr)
    )
    assert actual == sort_rows((doc_id, reference_spans(text)) for doc_id, text in rows)
    assert {span[0] for _, spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_owner_count_distinguishes_example_keys_from_leaked_secrets(
    spark, no_broadcasts
):
    example_text, leaked_text = (
        f'token = "{make_fake_key(name)}"' for name in ("tutorial", "leak")
    )
    shared_text, private_text = (
        f"use ghp_{make_fake_key(name).upper()}" for name in ("common", "own")
    )
    rows = [
        (n, f"{n} {example_text} {shared_text}", f"owner{n % 7}") for n in range(300)
    ]
    rows += [(300 + n, f"{n} {leaked_text}", "careless") for n in range(100)]
    rows += [(400, f"é {private_text}.", None)] * 9 + [(401, "password: changeme", "a")]
    rows += [
        (
            402,
            "see docs/getting-started/AnIntroductionToTheLibrary2024 and " + "ab" * 11,
            "a",
        )
    ]
    docs = make_docs_df(spark, rows)
    scan = scan_secrets(docs)
    findings = scan.report().where("doc_id IN (0, 300) OR doc_id >= 400")
    findings = findings.selectExpr("doc_id", "inline(findings)").distinct()
    assert collect_sorted(
        findings["doc_id", "kind", "n_repositories", "n_owners", "verdict"]
    ) == [
        *[(0, kind, 300, 7, "example") for kind in ("assign", "hex")],
        *[(300, kind, 100, 1, "live") for kind in ("assign", "hex")],
        (400, "vendor", 1, 1, "live"),
        (401, "assign", 1, 1, "weak"),
    ]
    secret_pattern = "|".join([make_fake_key("leak"), private_text[4:], "changeme"])
    expected = [
        (doc_id, re.sub(secret_pattern, "[SECRET]", text), owner)
        for doc_id, text, owner in rows
    ]
    assert collect_sorted(scan.redact(docs)) == collect_sorted(
        make_docs_df(spark, expected)
    )


def test_redacts_entire_secret_when_base_match_is_partial(spark):
    rng = random.Random(2)

    def make_secret(separators):
        parts = [
            "".join(rng.choices("GHJKLMNPQRghjkmnpqr23456789", k=12)) for _ in range(2)
        ]
        parts.insert(rng.randint(0, 2), make_fake_key(parts[0])[:28])
        return rng.choice(separators).join(parts)

    secret_factories = {
        "Bearer {} é": lambda: make_secret("._-"),
        "use {} now": lambda: "xoxb-" + make_secret("-"),
        "db://admin:{}@host/x": lambda: make_secret("!$%"),
        "password = {}\nnext": lambda: make_secret("!#(é'"),
        "password: {} next": lambda: "changeme!" + make_secret("!"),
        'token="{}", next': lambda: make_secret([" ", "'", '\\"']),
        "secret: '{}' next": lambda: make_secret(' "?'),
    }
    cases = list(enumerate(list(secret_factories) * 30))
    docs = make_docs_df(
        spark,
        [
            (n, template.format(secret_factories[template]()), "owner")
            for n, template in cases
        ],
    )
    redacted = scan_secrets(docs).redact(docs).select("doc_id", "text")
    assert collect_sorted(redacted) == [
        (n, template.format("[SECRET]")) for n, template in cases
    ]


def test_empty_input_has_no_secrets(spark):
    docs = make_docs_df(spark, [])
    scan = scan_secrets(docs)
    assert scan.report().collect() == scan.redact(docs).collect() == []

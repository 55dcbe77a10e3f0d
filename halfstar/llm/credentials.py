"""Secret scanning that combines pattern matching with corpus-wide ownership counts.

An example key from a tutorial appears under many owners. A leaked key appears only under the owner
who leaked it, even across many repositories. The scan stores and shuffles only candidate hashes.
"""

import hashlib
import math
import re
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import Texts, decoded, make_text_udf
from halfstar.llm.blocks import fingerprint
from halfstar.llm.screens import build_text_prefilter
from halfstar.llm.spans import mask_spans
from halfstar.operators.skew import Lookup
from halfstar.runtime.scratch import stage

ASSIGNMENT_PATTERN = r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *"""
# Maps each kind to a pattern whose one matching group captures the secret, and its minimum length.
BASE_PATTERNS = {
    "assign": (ASSIGNMENT_PATTERN + r"""["']?([A-Za-z0-9+/_.=-]+)""", 6),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
EXTENDED_PATTERNS = {
    # The published prefixes of GitHub, GitLab, Slack, Stripe and Google keys.
    "vendor": (
        r"\b((?:gh[pousr]_|glpat-|xox[abprs]-|[rs]k_live_|AIza)[A-Za-z0-9_-]{16,})",
        20,
    ),
    "bearer": (r"\bBearer +([A-Za-z0-9+/_.=-]{20,})", 20),
    "url": (r"://[^\s:/@]{1,64}:([^\s:/@]{6,128})@", 6),
    "pem": (r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----([A-Za-z0-9+/=\s]+)", 40),
    # The full assigned value, up to its closing quote or, failing that, the next whitespace.
    "value": (
        ASSIGNMENT_PATTERN + r"""(?:"((?:[^"\\\n]|\\.)*)"|'([^'\n]*)'|["']?(\S+))""",
        6,
    ),
    "random": (r"([A-Za-z0-9+/_-]{32,})", 32),
}
PATTERNS = {
    kind: (re.compile(pattern, re.ASCII), min_length)
    for kind, (pattern, min_length) in (BASE_PATTERNS | EXTENDED_PATTERNS).items()
}
ANY_PATTERN = "|".join(pattern.pattern for pattern, _ in PATTERNS.values())
PLACEHOLDER = re.compile(
    "(?i)example|sample|dummy|change_?me|your[_-]|placeholder|xxxx|123456"
)
MIN_ENTROPY_BITS = 2.5
# Minimum rate of character class changes (digit, upper, lower) for a string to count as random.
MIN_CHAR_CLASS_CHANGE_RATE = 0.3
CHAR_CLASS_RUN_PATTERN = re.compile("[0-9]+|[A-Z]?[a-z]+|[A-Z]+")

CANDIDATES_SCHEMA = """
    ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, base: BOOLEAN,
    value_start: BIGINT, value_end: BIGINT, digest: BINARY, plausible: BOOLEAN>>
"""
FINDING_FIELDS = (
    *("kind", "start", "end", "base", "value_start", "value_end"),
    *("n_repositories", "n_owners", "verdict"),
)


@dataclass(frozen=True)
class SecretScan:
    """`members` maps each document to its `fingerprint`; `texts` maps fingerprints to `findings`.

    `ownership` holds `n_repositories` and `n_owners` for each candidate `digest`.
    """

    members: DataFrame
    texts: Lookup
    ownership: DataFrame

    def report(self) -> DataFrame:
        """Return each document's `doc_id` and its `findings`, ordered by start and then kind."""
        findings = F.coalesce("findings", F.array()).alias("findings")
        return self.texts.join(self.members).select("doc_id", findings)

    def redact(self, docs: DataFrame, length: str | None = None) -> DataFrame:
        """Replace detected values in the scanned documents with `[SECRET]`, except common examples.

        `length` names a character count column to update when a text changes. Only documents that
        may have a finding are shuffled.
        """
        is_candidate = build_text_prefilter(self.texts.rows)
        rows = (
            docs.where(is_candidate)
            .select(F.struct("*"), fingerprint())
            .toDF("doc", "fingerprint")
        )

        def to_value_span(finding: Column) -> Column:
            start = finding.value_start.alias("start")
            end = finding.value_end.alias("end")
            return F.struct(F.lit("secret").alias("kind"), start, end)

        spans = F.transform(
            F.filter("findings", lambda finding: finding.verdict != "example"),
            to_value_span,
        )
        rows = self.texts.join(stage(rows))
        rows = rows.select("doc", mask_spans(rows.doc.text, spans).alias("text"))
        doc = rows.doc.withField("text", rows.text)
        if length:
            new_length = F.when(rows.text != rows.doc.text, F.length("text"))
            doc = doc.withField(length, new_length.otherwise(rows.doc[length]))
        return docs.where(~is_candidate).union(
            rows.select(doc.alias("doc")).select("doc.*")
        )


def scan_secrets(
    docs: DataFrame,
    repository_col: str = "doc_id",
    owner_col: str = "source",
    min_example_owners: int = 3,
    min_example_repositories: int = 5,
) -> SecretScan:
    """Find candidate secrets in full texts and classify each by how widely it occurs in the corpus.

    A candidate's `verdict` is "example" if it has at least `min_example_owners` owners and
    `min_example_repositories` repositories. Otherwise it is "live" if it looks random and "weak" if
    not. Matches of `BASE_PATTERNS` are always findings. Other matches are candidates if earlier
    ones do not fully cover them and they either look live or extend an earlier one. These are
    findings unless classified as examples. Spans cover whole matches and may overlap.

    Null or empty texts have no findings. A null owner or repository counts as one distinct value.
    Duplicate rows do not affect counts and get the same findings. Other columns are ignored.
    """
    candidates_col = make_text_udf(_find_candidates, CANDIDATES_SCHEMA)("text").alias(
        "candidates"
    )
    ownership_cols = F.col(repository_col).alias("repository"), F.col(owner_col).alias(
        "owner"
    )
    scanned = stage(
        docs.select(
            "doc_id",
            fingerprint().alias("fingerprint"),
            *ownership_cols,
            candidates_col
        )
    )

    occurrences = scanned.select(
        F.explode("candidates.digest").alias("digest"), "owner", "repository"
    )
    count_aggs = F.sum("count").alias("n_repositories"), F.count("*").alias("n_owners")
    ownership_counts = (
        occurrences.distinct()
        .groupBy("digest", "owner")
        .count()
        .groupBy("digest")
        .agg(*count_aggs)
    )
    ownership = Lookup.computed(ownership_counts, "digest")

    candidates = scanned.select("fingerprint", F.posexplode("candidates")).select(
        "*", "col.*"
    )
    joined = ownership.join(candidates.drop("col").distinct(), like=occurrences)
    is_example = (joined.n_owners >= min_example_owners) & (
        joined.n_repositories >= min_example_repositories
    )
    verdict = (
        F.when(is_example, "example").when(joined.plausible, "live").otherwise("weak")
    )
    findings = joined.withColumn("verdict", verdict).where(
        "base OR verdict != 'example'"
    )
    sorted_findings = F.sort_array(
        F.collect_list(F.struct("pos", F.struct(*FINDING_FIELDS).alias("finding")))
    )
    texts = findings.groupBy("fingerprint").agg(
        sorted_findings.finding.alias("findings")
    )
    doc_fingerprints = scanned.select("doc_id", "fingerprint")
    return SecretScan(
        doc_fingerprints, Lookup.computed(texts, "fingerprint"), ownership.rows
    )


def _find_candidates(texts: Texts) -> list[list[tuple]]:
    # Prefilter with Arrow's regex engine, which scans clean texts many times faster than Python's.
    has_match = pc.match_substring_regex(
        pa.array(texts, pa.large_binary()), ANY_PATTERN
    ).to_pylist()
    return [
        _find_candidates_in_text(decoded(text)) if hit else []
        for text, hit in zip(texts, has_match)
    ]


def _find_candidates_in_text(text: str) -> list[tuple]:
    candidates, covered = [], bytearray(len(text))
    for kind, (pattern, min_length) in PATTERNS.items():
        for match in pattern.finditer(text):
            (start, end), is_base = match.span(match.lastindex), kind in BASE_PATTERNS
            value = text[start:end]
            n_covered = covered.count(1, start, end)
            if len(value) < min_length:
                continue
            is_plausible = _is_likely_real_secret(value) and (
                kind != "random" or _looks_random(value)
            )
            extends_match = n_covered > 0 and kind != "random"
            if is_base or (is_plausible or extends_match) and n_covered < len(value):
                covered[start:end] = b"\1" * len(value)
                digest = hashlib.sha256(value.encode()).digest()[:16]
                candidates.append(
                    (kind, *match.span(), is_base, start, end, digest, is_plausible)
                )
    return sorted(candidates, key=lambda candidate: candidate[1])


def _is_likely_real_secret(value: str) -> bool:
    probabilities = [count / len(value) for count in Counter(value).values()]
    entropy = -sum(p * math.log2(p) for p in probabilities)
    return entropy >= MIN_ENTROPY_BITS and not PLACEHOLDER.search(value)


def _looks_random(value: str) -> bool:
    """Return whether a bare string looks more like a key than a long identifier or path."""
    change_rate = len(CHAR_CLASS_RUN_PATTERN.findall(value)) / len(value)
    return (
        change_rate >= MIN_CHAR_CLASS_CHANGE_RATE
        and value.count("-") < 4
        and any(map(str.isdigit, value))
    )

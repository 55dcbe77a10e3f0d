"""Personal data (PII) detection using strict regexes, plus a semi-Markov tagger for recall."""

import re
from collections.abc import Iterator
from functools import cache
from itertools import accumulate, groupby
from typing import NamedTuple

import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from halfstar.llm.batches import Texts, decoded, make_text_udf
from halfstar.llm.personal_examples import KINDS, generate_synthetic_examples
from halfstar.llm.segments import ANCHOR_CHARACTERS, luhn_sum
from halfstar.llm.semimarkov import Tagger, fit_tagger
from halfstar.llm.spans import mask_spans

TRAINING_EXAMPLES = 4000
# Number of context characters the tagger reads on each side of an anchor.
CONTEXT_CHARACTERS = 96
PASSAGE_CHARACTERS = 1 << 16
SPANS_SCHEMA = "ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, base: BOOLEAN>>"

# The lookbehinds do not affect the matches. They avoid retrying at every character of a long run.
EMAIL = regex.compile(
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
IP = re.compile(r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def find_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Return `doc_id` and the PII `spans` in each row's full text, sorted by kind and then start.

    A `base` span is a strict regex match for an email address, an IPv4 address, a card number that
    passes the Luhn check or an international phone number. The tagger adds entities not covered by
    base spans, such as national phone numbers, mistyped card numbers and IBANs. Its kind ids are
    indices into `KINDS`, and by default it is trained on synthetic examples. Every tagged entity
    contains an anchor, so the full text is scanned for anchors and only their context is tagged.

    Null or empty texts have no spans. Rows are processed independently, so duplicate rows and null
    ids are preserved. Other columns are ignored.
    """
    return docs.select("doc_id", _build_spans_column(docs, tagger).alias("spans"))


def mask_personal_data(docs: DataFrame, tagger: Tagger | None = None) -> DataFrame:
    """Replace each span detected by `find_personal_data` with `[KIND]`. Null texts stay null."""
    return docs.withColumn(
        "text", mask_spans(F.col("text"), _build_spans_column(docs, tagger))
    )


@cache
def default_tagger() -> Tagger:
    """Return a tagger trained deterministically on synthetic examples."""
    return fit_tagger(generate_synthetic_examples(TRAINING_EXAMPLES), len(KINDS))


def find_spans(tagger: Tagger, texts: Texts) -> list[list[tuple[str, int, int, bool]]]:
    """Return the base (regex) spans and the tagger spans for each text."""
    texts = list(map(decoded, texts))
    pattern = _compile_anchor_pattern(tagger.anchor_words)
    passages = [
        p for i, text in enumerate(texts) for p in _extract_passages(pattern, i, text)
    ]
    spans, covered = [[] for _ in texts], {}
    for text_idx in {passage.number for passage in passages}:
        covered[text_idx] = bytearray(len(texts[text_idx]))
        for kind, start, end in _find_base_spans(texts[text_idx]):
            spans[text_idx].append((kind, start, end, True))
            covered[text_idx][start:end] = b"\1" * (end - start)
    for text_idx, kind, start, end in _tag_passages(tagger, passages):
        if not all(covered[text_idx][start:end]):
            spans[text_idx].append((kind, start, end, False))
    return [
        sorted(row, key=lambda span: (KINDS.index(span[0]), span[1:])) for row in spans
    ]


class _Passage(NamedTuple):
    """A slice of a text starting at `offset`. Only entities that start in `own` are emitted."""

    number: int
    offset: int
    text: str
    own: range


@cache
def _compile_anchor_pattern(words: tuple[str, ...]) -> re.Pattern:
    """Compile a regex for a superset of the anchors. A leading character class speeds up scans."""
    initials = "".join(re.escape(word[0] + word[0].upper()) for word in words)
    suffixes = [rf"(?<![^\W_].)(?i:{re.escape(word[1:])})(?![^\W_])" for word in words]
    char_run = f"(?<=[{ANCHOR_CHARACTERS}])[{ANCHOR_CHARACTERS}]*"
    return re.compile(
        f"[{ANCHOR_CHARACTERS}{initials}](?:{'|'.join([char_run, *suffixes])})"
    )


def _extract_passages(
    anchor_pattern: re.Pattern, text_idx: int, text: str
) -> Iterator[_Passage]:
    """Yield merged context windows around anchors, splitting long ones into overlapping chunks."""
    windows = []
    for anchor in anchor_pattern.finditer(text):
        if not windows or anchor.start() - CONTEXT_CHARACTERS > windows[-1][1]:
            windows.append([max(0, anchor.start() - CONTEXT_CHARACTERS), 0])
        windows[-1][1] = anchor.end() + CONTEXT_CHARACTERS
    for start, end in windows:
        for chunk_start in range(start, end, PASSAGE_CHARACTERS):
            chunk = range(chunk_start, chunk_start + PASSAGE_CHARACTERS)
            offset = max(start, chunk.start - 2 * CONTEXT_CHARACTERS)
            yield _Passage(
                text_idx,
                offset,
                text[offset : min(end, chunk.stop + 2 * CONTEXT_CHARACTERS)],
                chunk,
            )


def _tag_passages(
    tagger: Tagger, passages: list[_Passage]
) -> Iterator[tuple[int, str, int, int]]:
    """Tag passages in size-bounded batches and yield (text index, kind, start, end) per entity."""
    totals = accumulate(len(passage.text) for passage in passages)
    for _, group in groupby(
        zip(totals, passages), lambda pair: pair[0] // PASSAGE_CHARACTERS
    ):
        batch = [passage for _, passage in group]
        for passage_idx, kind, start, end in tagger.tag(
            [passage.text for passage in batch]
        ):
            text_idx, offset, _, chunk = batch[passage_idx]
            if offset + start in chunk:
                yield text_idx, KINDS[kind], offset + start, offset + end


def _build_spans_column(docs: DataFrame, tagger: Tagger | None) -> Column:
    tagger_bc = docs.sparkSession.sparkContext.broadcast(tagger or default_tagger())
    return make_text_udf(
        lambda texts: find_spans(tagger_bc.value, texts), SPANS_SCHEMA
    )("text")


def _find_base_spans(text: str) -> Iterator[tuple[str, int, int]]:
    for match in EMAIL.finditer(text) if "@" in text else ():
        yield "email", *match.span()
    for match in IP.finditer(text):
        octets = [octet.lstrip("0").zfill(3) for octet in match[0].split(".")]
        if all(len(octet) == 3 and octet <= "255" for octet in octets):
            yield "ip", *match.span()
    for match in CARD.finditer(text):
        digits = re.sub("[^0-9]", "", match[0])
        if 16 <= len(digits) <= 19 and luhn_sum(digits) % 10 == 0:
            yield "card", *match.span()
    for match in PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, match[0])) <= 15:
            yield "phone", *match.span()

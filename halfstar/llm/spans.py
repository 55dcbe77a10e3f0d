"""Format and mask text spans. Offsets are zero-based code point indices, with exclusive ends."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from halfstar.llm.batches import Texts, decoded, make_text_udf


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated `kind:start:end` entries."""
    formatted = F.transform(
        spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
    )
    return F.array_join(formatted, ",")


def mask_spans(text: Column, spans: Column) -> Column:
    """Replace each span with `[KIND]`. Overlapping spans are merged under the first one's mask."""
    has_spans = F.array_size(spans) > 0
    masked = make_text_udf(_mask_texts, "STRING")(F.when(has_spans, text), spans)
    return F.when(has_spans, masked).otherwise(text)


def _mask_texts(texts: Texts, span_lists: list[list[dict] | None]) -> list[str]:
    results = []
    for text, spans in zip(map(decoded, texts), span_lists):
        parts, cursor = [], 0
        for span in sorted(spans or (), key=lambda span: span["start"]):
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
            cursor = max(cursor, span["end"])
        results.append("".join([*parts, text[cursor:]]))
    return results

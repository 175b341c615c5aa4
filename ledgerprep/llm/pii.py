"""PII detection that combines regex patterns with a conditional random field over word shapes.

The patterns find high-confidence matches. The CRF tagger adds likely PII that they miss: a card
number with a typo, a phone number without country code, an IPv6 address, ``name(at)host.org``. It
assigns each word a BIO (beginning, inside, outside) label, treating each line as one sequence.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerprep.llm.batches import sizes_to_offsets, text_udf
from ledgerprep.llm.corpus import with_derived_columns
from ledgerprep.llm.crf import LinearChainCRF, fit_crf
from ledgerprep.llm.edits import normalize_edits, splice
from ledgerprep.llm.pii_patterns import (
    PII_KINDS,
    PREFILTER_PATTERN,
    Span,
    find_pattern_spans,
)
from ledgerprep.llm.word_shapes import FEATURE_BITS, extract_word_features

_SPANS_SCHEMA = (
    "array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)
_ARROW_SPAN = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "by_pattern": pa.bool_(),
    }
)


@dataclass(frozen=True)
class Tagger:
    """BIO tagger: 0 is outside; ``2 * n + 1`` and ``2 * n + 2`` begin and continue ``kinds[n]``."""

    kinds: tuple[str, ...]
    model: LinearChainCRF

    def spans(self, texts: pa.Array) -> Iterator[tuple[int, Span]]:
        """Return the predicted (text index, span) pairs for non-null texts."""
        words = extract_word_features(texts)
        labels = self.model.decode(words.features, words.line_lengths)
        kind_ids = (labels - 1) // 2
        is_continuation = (
            (labels > 0) & (labels % 2 == 0) & (kind_ids == np.roll(kind_ids, 1))
        )
        is_continuation[sizes_to_offsets(words.line_lengths)[:-1]] = False
        first_words = np.flatnonzero((labels > 0) & ~is_continuation)
        last_words = np.flatnonzero((labels > 0) & ~np.roll(is_continuation, -1))
        spans = np.column_stack(
            [kind_ids[first_words], *words.locate(first_words, last_words)]
        )
        return (
            (row, Span(self.kinds[kind], *bounds))
            for kind, row, *bounds in spans.tolist()
        )


def train_tagger(labelled: DataFrame, max_rows: int = 5000) -> Tagger:
    """Fit a tagger to sentences or lines of ``text`` with their ``spans`` (kind, start, end).

    Only a deterministic sample of at most ``max_rows`` rows is collected to the driver for
    training. A word belongs to a span if they overlap. Null texts and incomplete spans are ignored,
    and a tagger trained without any spans predicts none.
    """
    valid_df = labelled.select("text", "spans").dropna(subset="text")
    sample = valid_df.orderBy(F.xxhash64("text", "spans")).limit(max_rows).toArrow()
    words = extract_word_features(sample["text"].combine_chunks().cast(pa.string()))
    word_indices = np.arange(len(words.starts))
    rows, starts, ends = words.locate(word_indices, word_indices)

    kinds = []
    labels = np.zeros(len(word_indices), np.int64)
    for row, spans in enumerate(sample["spans"].to_pylist()):
        row_words = word_indices[slice(*np.searchsorted(rows, [row, row + 1]))]
        for span in (
            Span(*map(span.get, Span._fields)) for span in spans or () if span
        ):
            if None in span:
                continue
            if span.kind not in kinds:
                kinds.append(span.kind)
            span_words = row_words[
                (starts[row_words] < span.end) & (ends[row_words] > span.start)
            ]
            labels[span_words] = 2 * kinds.index(span.kind) + 2
            labels[span_words[:1]] -= 1
    shape = (2**FEATURE_BITS, 2 * len(kinds) + 1)
    return Tagger(
        tuple(kinds), fit_crf(words.features, words.line_lengths, labels, shape)
    )


def detect_pii(docs: DataFrame, tagger: Tagger | None) -> DataFrame:
    """Add ``spans``: the ``kind``, ``start``, ``end`` and ``by_pattern`` of each PII match.

    Offsets are in code points, end-exclusive. All pattern spans are kept. If a tagger is given,
    its spans are added unless they are contained in a pattern span. Spans are sorted by start,
    then by kind (email, ip, card, phone, any other), then by end.

    Reads only ``text`` and does not shuffle. A null or empty text has no spans, and duplicate
    rows get identical spans.
    """
    ranks = {kind: rank for rank, kind in enumerate(PII_KINDS)}

    def detect_spans(texts: pa.Array) -> pa.Array:
        spans_by_row = [[] for _ in range(len(texts))]
        for row in pc.indices_nonzero(
            pc.match_substring_regex(texts, PREFILTER_PATTERN)
        ).to_pylist():
            spans_by_row[row] = [
                (*span, True) for span in find_pattern_spans(texts[row].as_py())
            ]
        for row, span in tagger.spans(texts) if tagger else ():
            spans_by_row[row].append((*span, False))
        for spans in filter(None, spans_by_row):
            spans[:] = _drop_covered_spans(spans)
            spans.sort(
                key=lambda span: (span[1], ranks.get(span[0], len(ranks)), span[2])
            )
        return pa.array(spans_by_row, pa.list_(_ARROW_SPAN))

    return with_derived_columns(
        docs,
        text_udf(detect_spans, _SPANS_SCHEMA)("text"),
        lambda spans: {"spans": spans},
    )


def masking_edits(spans: Column) -> Column:
    """Build edits that replace each span with a placeholder for its kind, such as ``<EMAIL>``."""
    return F.transform(
        spans,
        lambda span: F.struct(
            span["start"].alias("start"),
            span["end"].alias("end"),
            F.format_string("<%s>", F.upper(span["kind"])).alias("replacement"),
        ),
    )


def mask_text(spans: Column) -> Column:
    """Return ``text`` with :func:`masking_edits` applied to its spans. A null text stays null."""

    @F.arrow_udf("string")
    def apply_masks(texts: pa.Array, edits: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), edits.to_pylist())
        masked = [
            text and splice(text, normalize_edits(row_edits, len(text)))
            for text, row_edits in rows
        ]
        return pa.array(masked, pa.string())

    text_to_mask = F.when(F.size(spans) > 0, F.col("text"))
    return F.coalesce(apply_masks(text_to_mask, masking_edits(spans)), "text")


def _drop_covered_spans(spans: list[tuple]) -> list[tuple]:
    """Drop tagger spans that are fully contained in a pattern span."""
    result, max_pattern_end = [], 0
    for kind, start, end, by_pattern in sorted(
        spans, key=lambda span: (span[1], not span[3])
    ):
        if by_pattern or end > max_pattern_end:
            result.append((kind, start, end, by_pattern))
        if by_pattern:
            max_pattern_end = max(max_pattern_end, end)
    return result

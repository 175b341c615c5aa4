"""Language identification with bit-sliced Bloom filters of byte n-grams.

Each language has a Bloom filter of the n-grams that are typical of it. The filters share their
hash functions and are stored slot by slot, one bit per language. So the AND of an n-gram's slots
is the mask of all languages that contain it, at the cost of one lookup for every eight languages.
A text goes to the language whose bit is set most often, less the hits that it owes to chance.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerprep.llm.batches import (
    flatten_bytes,
    parent_indices,
    slice_by_bytes,
    to_struct_array,
    text_udf,
)
from ledgerprep.llm.corpus import deterministic_uniform, with_struct_fields

UNDETERMINED = "und"
# A model takes 256 KiB per language and goes to every task, which this number bounds.
MAX_LANGUAGES = 512

_NGRAM_BYTES = (3, 5)
_SLOT_BITS = 21
# The masks are built in stretches of this many slots, spread over the tasks.
_SLOTS_PER_CHUNK = 2**12
# One odd multiplier per multiply-shift hash function.
_HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
# Small enough for the n-grams of a slice to stay in the processor's cache.
_SLICE_BYTES = 2**17

_SPACE = ord(" ")
_ONLY_LETTERS = np.array(
    [b if b > 127 or chr(b).isalpha() else _SPACE for b in range(256)], "u1"
)
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


@dataclass(frozen=True)
class LanguageFilters:
    """``masks[i, slot]`` holds the bits of languages ``8 * i`` to ``8 * i + 7``."""

    languages: tuple[str, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def shares(self, texts: pa.Array) -> np.ndarray:
        """Per text and language, the estimated share of its n-grams that the language contains."""
        hits = np.zeros((len(texts), len(self.masks), 8))
        totals = np.zeros((len(texts), 1))
        for ngrams, owners in _extract_ngrams(texts):
            slots, cells = _hash_to_slots(ngrams), owners << 8
            for group, masks in enumerate(self.masks):
                found = np.bitwise_and.reduce([masks.take(slot) for slot in slots])
                histogram = np.bincount(
                    cells + found, minlength=256 * len(texts)
                ).reshape(-1, 256)
                hits[:, group] += histogram @ _BITS_OF_BYTE
            totals += histogram.sum(axis=1, keepdims=True)
        seen = hits.reshape(len(texts), -1)[:, : len(self.languages)] / np.maximum(
            totals, 1
        )
        return np.clip(
            (seen - self.false_positive_rates) / (1 - self.false_positive_rates), 0, 1
        )

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """``lang_pred`` and ``score`` of non-null texts."""
        if not self.languages:
            return to_struct_array(
                lang_pred=[UNDETERMINED] * len(texts), score=np.zeros(len(texts))
            )
        shares = self.shares(texts)
        has_letter = pc.match_substring_regex(texts, r"\pL")
        best = pa.array(self.languages).take(shares.argmax(axis=1))
        return to_struct_array(
            lang_pred=pc.if_else(has_letter, best, UNDETERMINED),
            score=pc.if_else(has_letter, shares.max(axis=1), 0.0),
        )


def train_language_filters(
    labelled: DataFrame,
    docs_per_language: int = 1000,
    min_rate: float = 1e-6,
    min_relative_rate: float = 0.1,
) -> LanguageFilters:
    """Learn filters from the ``text`` and ``lang`` of the rows that have both. This runs jobs.

    Each language is learned from a repeatable sample of about ``docs_per_language`` whole
    documents. It keeps the n-grams that make up ``min_rate`` of its own, and that it uses at least
    ``min_relative_rate`` times as often as any other language. The second rule keeps quotations,
    foreign boilerplate and wrongly labelled rows out. Repeated rows count each time.
    """
    usable = labelled.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    by_size = usable.groupBy("lang").count().orderBy(F.desc("count"), "lang")
    sizes = dict(by_size.limit(MAX_LANGUAGES + 1).collect())
    if len(sizes) > MAX_LANGUAGES:
        raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
    masks = np.zeros((-(-len(sizes) // 8), 2**_SLOT_BITS), np.uint8)
    if sizes:
        number = F.array_position(F.lit(list(sizes)), F.col("lang")).cast("int") - 1
        rates = F.lit([docs_per_language / size for size in sizes.values()])
        sample = usable.filter(
            deterministic_uniform("language", "doc_id", "text") < rates[number]
        )
        counts = sample.select(number.alias("language"), "text").mapInArrow(
            _count_ngrams, "language int, ngram bigint, n bigint"
        )
        typical = _select_frequent_ngrams(counts, min_rate, min_relative_rate)
        for group, start, stretch in _build_mask_chunks(typical).collect():
            masks[group, start : start + _SLOTS_PER_CHUNK] = np.frombuffer(
                stretch, np.uint8
            )
    fill = [
        np.count_nonzero(masks[n // 8] & 1 << n % 8) / 2**_SLOT_BITS
        for n in range(len(sizes))
    ]
    return LanguageFilters(
        tuple(sizes), masks, np.array(fill) ** len(_HASH_MULTIPLIERS)
    )


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Add ``lang_pred``, and as ``score`` the share of the text's n-grams that it explains.

    Only ``text`` is read, and nothing is shuffled. A text that is null or has no letter is ``und``
    with score 0, as is every text if nothing was learned. Ties go to the language with more
    training rows, then to the smaller name. Repeated rows get the same result.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vars(filters))
    predict = text_udf(
        lambda texts: LanguageFilters(**shared.value).predict(texts),
        "struct<lang_pred: string, score: double>",
        _SLICE_BYTES,
    )
    return with_struct_fields(docs, predict("text"), "lang_pred", "score")


def is_recognised(min_score: float = 0.2) -> Column:
    """Whether an identified text is in a learned language, and not just nearest to one."""
    return (F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= min_score)


def _extract_ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, all n-grams as integers, and the index of the text that each is from.

    Texts are lower-cased, and each run of ASCII characters other than letters becomes one space.
    """
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(" ", pc.utf8_lower(texts), " ", "")
    )
    data = _ONLY_LETTERS.take(data)
    stays = (data != _SPACE) | (np.roll(data, 1) != _SPACE)
    stays[offsets[:-1]] = True
    owners = parent_indices(np.add.reduceat(stays, offsets[:-1], dtype=np.int64))
    padded = np.concatenate([data[stays], np.zeros(8, np.uint8)])
    next_eight = np.ndarray(len(owners), "<u8", padded, strides=1)
    for size in _NGRAM_BYTES:
        inside = owners[: 1 - size] == owners[size - 1 :]
        ngrams = next_eight[: 1 - size] & np.uint64(256**size - 1)
        yield ngrams[inside], owners[size - 1 :][inside]


def _hash_to_slots(ngrams: np.ndarray) -> list[np.ndarray]:
    shift = np.uint64(64 - _SLOT_BITS)
    return [
        (ngrams * np.uint64(odd) >> shift).view(np.int64) for odd in _HASH_MULTIPLIERS
    ]


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for language in batch["language"].unique():
            texts = (
                batch["text"]
                .filter(pc.equal(batch["language"], language))
                .cast(pa.string())
            )
            for rows in slice_by_bytes(texts):
                for ngrams, _ in _extract_ngrams(texts[rows]):
                    distinct, n = np.unique(ngrams.view(np.int64), return_counts=True)
                    yield pa.record_batch(
                        {
                            "language": pa.repeat(language, len(n)),
                            "ngram": distinct,
                            "n": n,
                        }
                    )


def _select_frequent_ngrams(
    counts: DataFrame, min_rate: float, min_relative_rate: float
) -> DataFrame:
    """The n-grams to keep, which are at most ``1 / min_rate`` per language."""
    summed = counts.groupBy("language", "ngram").agg(F.sum("n").alias("n"))
    totals = F.broadcast(summed.groupBy("language").agg(F.sum("n").alias("total")))
    rated = summed.join(totals, "language").withColumn(
        "rate", F.col("n") / F.col("total")
    )
    common = rated.filter(F.col("rate") >= min_rate)
    compared = common.withColumn("top", F.max("rate").over(Window.partitionBy("ngram")))
    typical = compared.filter(F.col("rate") >= min_relative_rate * F.col("top"))
    return typical.select("language", "ngram")


def _build_mask_chunks(typical: DataFrame) -> DataFrame:
    """The masks of each ``group`` of eight languages, in stretches of slots from ``start``."""

    @F.arrow_udf("array<bigint>")
    def slots_of(ngrams: pa.Array) -> pa.Array:
        slots = np.column_stack(_hash_to_slots(ngrams.to_numpy().view(np.uint64)))
        return pa.ListArray.from_arrays(
            np.arange(len(slots) + 1) * slots.shape[1], slots.ravel()
        )

    def stretch(key: tuple[pa.Scalar, ...], bits: pa.Table) -> pa.Table:
        masks = np.zeros(_SLOTS_PER_CHUNK, np.uint8)
        np.bitwise_or.at(
            masks, bits["place"].to_numpy(), bits["bit"].to_numpy().astype(np.uint8)
        )
        return pa.table(
            {"group": [key[0]], "start": [key[1]], "masks": [masks.tobytes()]}
        )

    bits = typical.withColumn("slot", F.explode(slots_of("ngram"))).selectExpr(
        "language div 8 AS group",
        f"slot - slot % {_SLOTS_PER_CHUNK} AS start",
        f"slot % {_SLOTS_PER_CHUNK} AS place",
        "shiftleft(1, language % 8) AS bit",
    )
    stretches = bits.groupBy("group", "start")
    return stretches.applyInArrow(stretch, "group bigint, start bigint, masks binary")

"""Small test corpora. All text and personal data in them are synthetic."""

import random
from functools import cache

import pyarrow as pa
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerprep.llm.corpus import TABLE_SCHEMAS
from ledgerprep.llm.tokens import tokenizer_path

SYLLABLES = {
    "en": "th he in er an re on ing tion wh sh ly".split(),
    "de": "sch ei ung keit ü ä ver zu pf tz ß lich".split(),
    "ru": "ст но ов ли ый ка пр же ть ся ра до".split(),
}

# Names that the operators use for their output and intermediate columns.
COLLIDING_NAMES = (
    "score kept size shard slot spans ids key count weight salt position n_lines n_tokens sampled "
    "language digest component queue version level_0 _value _VALUE_ _found _key _key_doc_id a.b"
).split()

_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)


def random_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_doc(
    doc_id: int | None, text: str | None, lang: str | None = "en", source="web"
) -> dict:
    n_chars = None if text is None else len(text)
    return {
        "doc_id": doc_id,
        "text": text,
        "lang": lang,
        "source": source,
        "n_chars": n_chars,
    }


def make_docs(texts) -> list[dict]:
    return [make_doc(doc_id, text) for doc_id, text in enumerate(texts)]


def to_arrow_table(rows: list[dict]) -> pa.Table:
    return pa.Table.from_pylist(rows, _SCHEMA)


def documents(spark, rows: list[dict]):
    return spark.createDataFrame(to_arrow_table(rows), TABLE_SCHEMAS["documents"])


def with_colliding_columns(docs):
    """Add extra columns whose names collide with those used by the operators."""
    return docs.select("*", *(F.lit("theirs").alias(name) for name in COLLIDING_NAMES))


def assert_extra_columns_preserved(result_df, *overwritten_columns: str) -> None:
    columns = [
        f"`{name}`" for name in COLLIDING_NAMES if name not in overwritten_columns
    ]
    assert set(result_df.select(columns).first()) == {"theirs"}


@cache
def odd_rows() -> list[dict]:
    """Return edge cases: nulls in every column, blank and huge texts, ties, duplicate rows/IDs."""
    rng = random.Random(11)
    footer = "All rights of this page are reserved"
    rows = [
        make_doc(
            7 * n - 100,
            f"{random_text(rng, 40, lang)}\n{footer}",
            lang,
            rng.choice(["web", "books"]),
        )
        for n, lang in enumerate(["en", "en", "de", "ru"] * 10)
    ]
    long_text = random_text(rng, 150_000)
    texts = [
        None,
        None,
        "",
        " \t\n",
        " \t\n",
        "12 34 !!",
        "One",
        "ONE",
        "Ä",
        "ä",
        "😀\x00\xa0x\r\n",
    ]
    texts += [long_text, f"{long_text} tail", "x" * 50_000, rows[0]["text"].upper()]
    texts += [
        "write to ann.lee@example.org or call +1 (202) 555-0100 <|endoftext|> now"
    ]
    rows += [make_doc(1000 + n, text) for n, text in enumerate(texts)]
    rows += [
        make_doc(2**62, random_text(rng, 30), None, None),
        make_doc(-(2**62), None, None, None),
    ]
    rows += [
        make_doc(None, rows[1]["text"]),
        make_doc(None, random_text(rng, 9)),
        make_doc(None, None),
    ]
    return [
        *rows,
        rows[2],
        rows[2],
        rows[3] | {"text": f"{footer}\n{random_text(rng, 25, 'ru')}"},
    ]


def fold(text: str | None) -> bytes:
    return (text or "").encode().lower()


@cache
def tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def token_ids(name: str, text: str | None) -> list[int]:
    return tokenizer(name).encode(text or "", add_special_tokens=False).ids

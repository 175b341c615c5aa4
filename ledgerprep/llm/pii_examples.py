"""Synthetic training data for the PII tagger, for use when you have no labels of your own.

All values are generated at random from the templates below, so none is real personal data. The
tagger sees only word shapes, so random letters serve as the surrounding words.
"""

import random
from string import ascii_lowercase, ascii_uppercase, digits

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

LABELLED_SCHEMA = (
    "text string, spans array<struct<kind: string, start: bigint, end: bigint>>"
)

# Placeholders: # is a digit, ? one to three digits, ~ a hex digit, ^ an uppercase letter, * a word.
PII_FORMATS = {
    "email": (
        "*@*.*",
        "*.*@*.*",
        "*?@*.*.*",
        "*.?@*#.*.*",
        "^*.^*@*-*.*",
        "^*_?@*.*",
        "^^^.?@^^^^#.^^^.^^^",
        "*(at)*.*",
        "*.*[at]*[dot]*",
    ),
    "ip": (
        "?.?.?.?",
        "###.###.###.?",
        "?.?.?.?:####",
        "2001:~~~:~~~~:~~~~:~~~~:~~~~:~~~:~~~~",
        "fe80::~~~~:~~~~:~~~~:~~~~",
    ),
    "card": (
        "################",
        "###############",
        "#### #### #### ####",
        "####-####-####-####",
        "#### ###### #####",
    ),
    "phone": (
        "+# (###) ###-####",
        "+#-###-###-####",
        "+## ## #### ####",
        "+## # ## ## ## ##",
        "+###########",
        "(###) ###-####",
        "(###)###-####",
        "###-###-####",
        "###.###.####",
        "0###/#######",
    ),
}
NON_PII_FORMATS = (
    "?",
    "####",
    "#####",
    "########",
    "##########",
    "#############",
    "? ? ?",
    "#### ####",
    "? ^* ####",
    "(?)",
    "(####)",
    "+?",
    "?%",
    "?.#",
    "?,###.##",
    "#.?.#",
    "v#.#.#",
    "?-?",
    "####-####",
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "##:##:##",
    "###-#-##-######-#",
    "^^-#####",
    "^^ ^^-^^ #.#",
    "^^^-^*-^*: ^*-#.#",
    "?*",
    "*?",
    "*-*",
    "*_*",
    "*.*",
    "*(*)",
    "^*^*",
    "^^*",
    "@*",
    "https://*.*/*/?",
    "~" * 8,
    "~" * 32,
    "~" * 40,
)

# Maps each placeholder to (alphabet, minimum length, maximum length).
_PLACEHOLDERS = {
    "#": (digits, 1, 1),
    "?": (digits, 1, 3),
    "~": (digits + "abcdef", 1, 1),
    "^": (ascii_uppercase, 1, 1),
    "*": (ascii_lowercase, 1, 12),
}
_WORD_FORMATS = (
    "*",
    "*",
    "*",
    "*",
    "**",
    "*,",
    "*.",
    "^*",
    "^*:",
    "^",
    "^^^^",
    "^^^^^^^^^",
)


def generate_labelled_examples(
    spark: SparkSession, num_rows: int = 1500, seed: int = 0
) -> DataFrame:
    """Generate lines of ``text`` mixing PII and non-PII values, with ``spans`` marking the PII."""
    rng = random.Random(seed)
    lines = pa.Table.from_pylist(
        [_generate_labelled_line(rng) for _ in range(num_rows)]
    )
    return spark.createDataFrame(lines, LABELLED_SCHEMA)


def _generate_labelled_line(rng: random.Random) -> dict:
    text, spans = "", []
    for _ in range(rng.randint(1, 16)):
        rand = rng.random()
        if rand < 0.12:
            kind = rng.choice(list(PII_FORMATS))
            value = _fill_template(rng.choice(PII_FORMATS[kind]), rng)
            spans.append(
                {"kind": kind, "start": len(text), "end": len(text) + len(value)}
            )
        else:
            value = _fill_template(
                rng.choice(NON_PII_FORMATS if rand < 0.3 else _WORD_FORMATS), rng
            )
        text += value + " "
    return {"text": text.upper() if rng.random() < 0.1 else text, "spans": spans}


def _fill_template(template: str, rng: random.Random) -> str:
    parts = (_PLACEHOLDERS.get(symbol, (symbol, 1, 1)) for symbol in template)
    return "".join(
        "".join(rng.choices(chars, k=rng.randint(*bounds))) for chars, *bounds in parts
    )

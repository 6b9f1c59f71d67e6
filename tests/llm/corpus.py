"""Synthetic texts and DataFrame helpers for the tests."""

import random

import pyarrow as pa

from tests.support.world import records

SYLLABLES = {
    "en": "th er on an in ed ing tion sh wh ly ea ou st",
    "de": "sch ein ung ber lich keit ü ö ch en ge tz st ver",
    "fr": "eau oi é è ment que ai ou ç elle aux ier an on",
    "es": "ción os as ñ ado ue rr ll ez í que mente ar ie",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  WORDS\n",
    "12 345 !!!",
    "É é\u00a0no-break\u2003em\u0085next\x1cfile \x00 nul",
    "日本語のテキスト 😀👩‍👩‍👧 e\u0301 İI ΟΔΟΣ. ǅ",
    "it's <|endoftext|> they'RE  \n\n 'll x.y,z!? a\tb \r\nc   ",
]


def prose(seed: int, words: int = 120, lang: str = "en") -> str:
    rng = random.Random(seed)
    syllables = SYLLABLES[lang].split()
    generated = [
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(words)
    ]
    return "".join(
        word + (".\n" if n % 12 == 11 else " ") for n, word in enumerate(generated)
    ).strip()


def mutate_words(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def table(spark, texts, ids=None, **columns):
    """Build a documents DataFrame coalesced to two partitions. IDs default to 0, 1, 2, ..."""
    ids = range(len(texts)) if ids is None else ids
    arrays = {"doc_id": pa.array(ids, pa.int64()), "text": pa.array(texts, pa.string())}
    arrays |= {name: pa.array(values, pa.string()) for name, values in columns.items()}
    return spark.createDataFrame(pa.table(arrays)).coalesce(2)


def with_conflicting_columns(documents, *names: str):
    """Add columns that collide with an operator's own columns, plus one with a dotted name."""
    return documents.selectExpr(
        "*", *[f"'stale' AS `{name}`" for name in (*names, "a.b")]
    )


def sorted_records(df, key: str = "doc_id") -> list[dict]:
    return sorted(records(df), key=lambda row: (row[key] is not None, row[key]))

"""Small test corpora. All texts, including the insults, are synthetic."""

import random
from itertools import product

from tests.support import create_df, read_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Extra columns whose names collide with the operators' output and intermediate columns.
CONFLICTING_COLUMNS = (
    "score size copies copy target position kept spans component_id n_tokens n_bytes item_id "
    "toxic_score quality_score lang_pred bucket anchor digest fold labels term total rank"
).split()

_SYLLABLES = {
    "en": "th er on an re in ing st sh ly",
    "de": "ein ung ch ver ge ä ö ß keit tz",
}
_STOP_WORDS = {"en": "the of and to a is", "de": "der die und das von mit"}


def generate_prose(seed, count=80, lang="en"):
    """Generate synthetic sentences with ``count`` words in total."""
    rng = random.Random(f"{lang}{seed}")
    content_words = list(map("".join, product(_SYLLABLES[lang].split(), repeat=3)))
    pools = content_words, content_words, _STOP_WORDS[lang].split()
    words = [rng.choice(rng.choice(pools)) for _ in range(count)]
    sentences = (" ".join(words[start : start + 11]) for start in range(0, count, 11))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def replace_words(text, seed, count=1):
    """Return the text with ``count`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), count):
        words[i] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


def corpus(spark, texts):
    return create_df(spark, "doc_id bigint, text string", *texts.items())


def read_texts(data_dir):
    return {row["doc_id"]: row["text"] for row in read_rows(data_dir, "documents")}


def collect_by_id(df, *columns):
    """Map each ``doc_id`` to its column value, or tuple of values. Assert that ids are unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}
    assert len(values_by_id) == len(rows)
    return values_by_id


_SHARED_TEXT = generate_prose("shared", 70)

EDGE_CASE_TEXTS = {
    -(2**63): None,
    -1: "",
    0: " \t\r\n\x0b\x0c",
    1: "One",
    2: "oNE",
    3: "12 345 !!",
    4: "a" * 3000,
    5: "ha " * 700,
    6: "😀 naïve Ünïcode  字漢字 İ ẞ \x00\x1c\x85 " * 12,
    7: "it's we'll 'd ''t <|endoftext|><|endoftext|> <|endof  \n\n x  ",
    8: generate_prose("long", 100_000),
    9: f"{generate_prose(9)} {_SHARED_TEXT}",
    10: f"{_SHARED_TEXT} {generate_prose(10, lang='de')}",
    11: generate_prose(11, 200),
    12: generate_prose(11, 200),
    13: replace_words(generate_prose(11, 200), 13),
    14: f"Zz {generate_prose(14)}",
    2**63 - 1: generate_prose(15, lang="de"),
}


def create_edge_case_documents(spark):
    """Build a DataFrame from ``EDGE_CASE_TEXTS`` with nulls, duplicates and conflicting columns."""
    rows = [
        (
            key,
            text,
            ("en", "de", None)[n % 3],
            (None, "web", "web", "books")[n % 4],
            n % 5 or None,
        )
        for n, (key, text) in enumerate(EDGE_CASE_TEXTS.items())
    ]
    rows += [
        rows[0],
        rows[-1],
        (14, "Aa", *rows[-2][2:]),
        (14, None),
        (None, generate_prose(15, lang="de")),
    ]
    extra_columns = (f"'extra' AS {name}" for name in CONFLICTING_COLUMNS)
    return create_df(spark, DOCUMENT_SCHEMA, *rows).selectExpr("*", *extra_columns)

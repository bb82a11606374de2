"""Small test corpora. All texts are synthetic."""

import random
import re
import string

from retrolens.functions.columns import create_local_df

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower(text):
    return (text or "").translate(_ASCII_LOWER)


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(seed, num_words, vocabulary=100_000):
    """Generate a text of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


LONG_TEXT = random_text("long", 200_000)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "One",
    "ÉCOLE école Straße 𝒳😀 a b \x00 c\x1cd e",
    "x" * 5000,
    "line one\r\nline one\r\n\n \nline one",
    LONG_TEXT,
]


def make_edge_case_rows(texts=()):
    """Return (id, text) rows for ``texts`` and the edge-case texts, plus a duplicate row and two rows with null IDs."""
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS]))
    return [*rows, rows[len(texts) + 3], (None, "a text without any id"), (None, None)]


def documents(spark, rows, conflicting_columns=(), partitions=3):
    """Create a documents DataFrame from ``rows``, with a constant string column per name in ``conflicting_columns``."""
    df = create_local_df(spark, rows, "doc_id bigint, text string").repartition(
        partitions
    )
    return df.selectExpr("*", *(f"'own' AS `{name}`" for name in conflicting_columns))

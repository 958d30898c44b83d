"""Synthetic documents for the corpus tests, and a pure-Python reference for word splitting and shingling."""

import random
import re
import string

from pyspark.sql import functions as F

from tests.support import create_df

# Column names that the operators use internally for temporary columns.
COLLIDING_COLUMN_NAMES = (
    *"doc row page node chunk key hash first kind value place content address range seq".split(),
    *"start origin bucket total digest original payload _salt _range a.b".split(),
)
_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, n_words=60, words_per_line=12):
    """Generate sentences of synthetic words, deterministically for a given seed."""
    rng = random.Random(seed)
    words = []
    for i in range(n_words):
        word = "".join(
            rng.choices(
                ("ka", "lo", "mi", "ren", "tu", "sé", "vo"), k=rng.randint(1, 4)
            )
        )
        word = word.capitalize() if i % 6 == 0 else word + "." * (i % 6 == 5)
        words.append(word + ("\n" if (i + 1) % words_per_line == 0 else " "))
    return "".join(words).rstrip()


def replace_random_words(text, seed, n_edits):
    """Return `text` after `n_edits` random word replacements."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = rng.choice(("x", "y", f"z{seed}"))
    return " ".join(words)


EDGE_CASE_DOCUMENTS = [
    (1, generate_text(1)),
    (1, generate_text(1)),
    (2, generate_text(1)),
    (3, generate_text(3)),
    (3, generate_text(33)),
    (None, generate_text(3)),
    (None, generate_text(4)),
    (None, None),
    (5, None),
    (5, None),
    (6, ""),
    (7, " \t\r\n\x0b\x0c "),
    (8, "Two words"),
    (9, "two\nWORDS"),
    (10, "É 😀 \x00 a b"),
    (11, "é 😀 \x00 a b"),
    (12, generate_text(12, 60_000)),
    (13, "x" * 300_000),
    (-(2**63), generate_text(14)),
    (2**63 - 1, generate_text(14) + " more"),
]


def create_documents_df(spark, rows):
    """Create a multi-partition DataFrame from `(doc_id, text)` rows."""
    return create_df(spark, rows, "doc_id bigint, text string").repartition(3)


def with_clashing_columns(rows):
    """Add a column for each of `COLLIDING_COLUMN_NAMES`, with the column name as its value."""
    return rows.withColumns({name: F.lit(name) for name in COLLIDING_COLUMN_NAMES})


def has_clashing_columns(row):
    """Return whether the columns added by `with_clashing_columns` are unchanged in a collected row."""
    return all(row[name] == name for name in COLLIDING_COLUMN_NAMES)


def compute_shingle_set(text, width=5):
    """Return the set of shingles in `text`, each as a tuple of words."""
    words = re.findall(r"[^ \t-\r]+", (text or "").translate(_ASCII_LOWERCASE_TABLE))
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}

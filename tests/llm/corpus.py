"""Small synthetic corpora for the tests."""

import random

from pyspark.sql.types import StructType

from cliptrail.operators.frames import create_literal_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "One TWO",
    "ÉCOLE école İ K straße no break",
    "é 😀😀 漢字かな交じり文 \x00nul\x1c\x85",
    "a " * 700,
    "x" * 3000,
    "line\n\nline\r\nline\n \n \nline",
]
# Column names that the operators use internally.
CONFLICTING_COLUMNS = "id_hash text_hash row count start spans kept words level stratum _word _route".split()


def prose(seed, words, syllables="ba ko mi tu re sa lo ne vi du"):
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(1, 4))) for _ in range(words)
    )


def apply_random_edits(text, seed, n_edits):
    """Return the text with random word substitutions, deletions and insertions."""
    rng, words = random.Random(seed), text.split()
    for i in range(n_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [
            f"new{seed}x{i}"
        ] * rng.randint(0, 1)
    return " ".join(words)


def documents(spark, texts, ids=None, langs=None):
    """Build a three-partition documents DataFrame with extra columns to expose name collisions."""
    ids, langs = ids or range(len(texts)), langs or ["en"] * len(texts)
    rows = [
        (doc_id, text, lang, "test", len(text or ""), *CONFLICTING_COLUMNS)
        for doc_id, text, lang in zip(ids, texts, langs, strict=True)
    ]
    schema = ", ".join(
        [DOCUMENTS_SCHEMA, *(f"{name} string" for name in CONFLICTING_COLUMNS)]
    )
    return make_df(spark, schema, rows).repartition(3)


def make_df(spark, schema, rows):
    return create_literal_df(spark, StructType.fromDDL(schema), rows)


def by_id(df):
    return sorted(df.collect(), key=lambda row: (row[0] is None, row[0]))

"""Builders for small test corpora. All texts, pages and chat turns are synthetic."""

import random

DOCS_SCHEMA = "doc_id long, text string"


def make_words(num_words, seed, vocabulary=10**9):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(num_words)]


def make_prose(num_words, seed):
    """Generate sentences of random pseudo-words, totalling at least ``num_words`` words."""
    rng = random.Random(seed)
    syllables = "an ble ea er ing nd on or re th tion".split()
    sentences = []
    while num_words > 0:
        length = rng.randint(4, 14)
        words = [
            "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(length)
        ]
        sentences.append(" ".join(words).capitalize() + ".")
        num_words -= length
    return " ".join(sentences)


def make_docs_df(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCS_SCHEMA)


def with_clashing_columns(df, *names):
    """Add string columns that clash with output or internal names, plus one with special characters."""
    return df.selectExpr("*", *(f"'extra' AS `{name}`" for name in (*names, "a.b c")))


def sort_rows(rows):
    return sorted(map(tuple, rows), key=repr)

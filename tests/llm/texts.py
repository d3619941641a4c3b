"""Small made-up documents with odd rows, shared by the tests of the corpus operators."""

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, ids string, bins string"


def sample_rows():
    """Prose-like texts, edited copies, repeated texts, nulls, empties and one very long word."""
    rng = random.Random(3)
    words = ["".join(rng.choice("bdklmnrst") + rng.choice("aeiou") for _ in range(rng.randint(1, 4))) for _ in range(300)]
    texts = [" ".join(rng.choice(words) for _ in range(rng.randint(3, 160))) for _ in range(40)]
    for text in texts[:12]:
        own = text.split(" ")
        for _ in range(rng.randint(1, 4)):
            own[rng.randrange(len(own))] = "EDITED"
        texts.append(" ".join(own))
    texts += texts[:5]
    texts += [None, None, "", " \n\t ", "one", "One two  three's  \r\n\n x ", "é" * 3000 + " 한국어 😀…", "CC-BY and cc by, all rights\nreserved",
              "a <|endoftext|> b", "same line\nsame line\n\nsame line", "z " * 9000]
    return [(i, t, ["en", None, "xx"][i % 3], "s", 0, "clash", None) for i, t in enumerate(texts)]


def documents(spark):
    return spark.createDataFrame(sample_rows(), SCHEMA).repartition(3)


def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)

"""Synthetic test documents: generated text and edge-case rows."""

import random

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po".split(),
    "bb": "sch ung ber keit tz ö ein ach".split(),
    "cc": "да ро ми ст во ле ну ка".split(),
}

# Names that collide with the operators' intermediate or output columns.
CLASHING_NAMES = """row document node content lines removed rewritten count first words ids score
    spans votes quality toxic draw part start length n_lines at gram label number mask good step
    leaf tree digest item rank root proof""".split() + [
    "a.b `c`"
]


def generate_text(seed, num_words, language="aa"):
    """Generate sentences of synthetic words mixed with a few English stop words."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.2:
            return rng.choice(["the", "of", "and", "to"])
        return "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))

    return " ".join(generate_word() + "." * (n % 12 == 11) for n in range(num_words))


def replace_random_words(text, seed, num_edits=1):
    """Return ``text`` with ``num_edits`` random word substitutions."""
    rng, words = random.Random(seed), text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**4)}"
    return " ".join(words)


LONG_TEXT = generate_text("long", 120_000)

EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\n\n"),
    (4, generate_text(4, 60)),
    (4, generate_text(4, 60)),
    (5, generate_text(5, 60)),
    (5, generate_text(6, 60)),
    (None, generate_text(7, 60)),
    (None, None),
    (8, LONG_TEXT),
    (9, "\x00 😀 ¿½ ٣"),
]


def documents(spark, rows, clashing=False):
    """Create a DataFrame of ``doc_id`` and ``text``, optionally adding colliding column names."""
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    extra_columns = (
        f"'extra' AS `{name.replace('`', '``')}`" for name in CLASHING_NAMES
    )
    return docs.selectExpr("*", *extra_columns) if clashing else docs

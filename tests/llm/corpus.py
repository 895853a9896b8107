"""Small made-up texts for the corpus tests, odd ones included."""

import random
import re

WORDS = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
# Columns whose names the operators also use for results of their own.
CLASHING = "doc_id bigint, text string, source string, kept string, signals int, lines string, host string, rank int"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("the of and to a in".split()) if rng.random() < 0.3 else
                    "".join(rng.choice("abdeilmnorstu") for _ in range(rng.randint(3, 8))) for _ in range(n))


def odd_texts() -> list[tuple]:
    """(doc_id, text): null, empty, blank, tiny, very long, repeated and spaced-out texts."""
    rng = random.Random(5)
    long = sentence(rng, 30_000)
    texts = [None, "", " \n\t ", "one", "Two words", sentence(rng, 60), long, "a  b \n c  d\n\n", "x" * 70_000]
    rows = list(enumerate(texts, 1))
    return rows + [rows[5], (None, sentence(rng, 40)), (20, texts[5]), (21, long)]


def frame(spark, rows):
    return spark.createDataFrame([(i, t, "en", "site", None) for i, t in rows], SCHEMA)


def clashing(spark, rows):
    return spark.createDataFrame([(i, t, "site", "k", 1, "l", "h", 2) for i, t in rows], CLASHING)


def shingles(text):
    words = WORDS.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()

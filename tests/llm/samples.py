"""Small made-up document tables for the tests of the corpus operators."""

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, words: int, vocabulary: int = 400) -> str:
    """Made-up text of short words, with sentence ends and line breaks."""
    out = []
    for i in range(words):
        n = int(vocabulary * rng.random() ** 2)
        out.append("".join("bcdfgklmnprst"[n // 13 ** k % 13] + "aeiou"[(n + k) % 5] for k in range(1 + n % 3)))
        if i % 9 == 8:
            out[-1] += "." + "\n" * (i % 27 == 26)
    return " ".join(out)


def texts(seed: int = 1, count: int = 60) -> list[str | None]:
    """Plain, copied, edited, very long, empty, blank and null texts; some share passages."""
    rng = random.Random(seed)
    plain = [prose(rng, rng.choice([3, 12, 40, 120, 300])) for _ in range(count)]
    passage = prose(rng, 60)
    shared = [f"{prose(rng, 20)} {passage[:rng.randrange(100, len(passage))]} {prose(rng, 15)}" for _ in range(8)]
    copies = plain[:6] * 3
    edited = [t.replace("a", "e", 1) + " ñandú" for t in plain[10:20]]
    odd = [None, None, "", "", " \n\t ", "a", " ", "éé ß 漢字 кот", "x" * 70, "ab" * 60, "na " * 80, "\n\n\n", "0" * 300,
           prose(rng, 20000)]
    everything = plain + shared + copies + edited + odd
    rng.shuffle(everything)
    return everything


def documents(spark: SparkSession, rows: list[str | None]) -> DataFrame:
    sources = ["web", "books", None, "news", "Web"]
    data = [(i * 3, text, None if i % 7 == 0 else "en", sources[i % 5], len(text or "")) for i, text in enumerate(rows)]
    return spark.createDataFrame(data, SCHEMA).repartition(4)


def empty(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], SCHEMA)

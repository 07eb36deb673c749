"""Language identification with a string kernel.

Two texts are alike by the byte n-grams (one to three bytes) present in both: the blended-spectrum
presence kernel k(x, y) = |x and y| / sqrt(|x| |y|). A bounded sample of labelled texts gives the
landmarks of a Nystroem approximation, on which one ridge regression per language is solved. As the
kernel is linear in presence vectors, landmarks and coefficients fold into one matrix, and texts are
scored by products of presence matrices with it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import textbytes as tb
from starmart.sources.tables import read_table

GRAM_BITS = 15
SAMPLE_PER_LANGUAGE = 400
LANDMARKS_PER_LANGUAGE = 100
MAX_LANGUAGES = 1000
MAX_SAMPLE = 4000
MAX_LANDMARKS = 1000
RIDGE = 0.1
UNKNOWN = "und"


def presence(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """A row for each text: 1 where a hashed n-gram of the text is present."""
    rows = len(offsets) - 1
    found = np.zeros((rows, 1 << GRAM_BITS), np.float32)
    data, row = tb.LOWER[data].astype(np.uint32), tb.rows_of(offsets)
    gram = np.zeros(len(data), np.uint32)
    for length in (1, 2, 3):
        gram = gram[:len(data) - length + 1] * np.uint32(256) + data[length - 1:]
        inside = row[:len(gram)] == row[length - 1:]
        places = (gram + np.uint32(length << 24)) * np.uint32(0x9E3779B1) >> np.uint32(32 - GRAM_BITS)
        found[row[:len(gram)][inside], places[inside]] = 1
    return found


def _has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    letters = tb.sums_between((tb.LOWER[data] >= 0x61) & (tb.LOWER[data] <= 0x7A), offsets) > 0
    for row in np.flatnonzero(~letters & (np.diff(offsets) > 0)):
        text = data[offsets[row]:offsets[row + 1]].tobytes().decode("utf-8", "replace")
        letters[row] = any(map(str.isalpha, text))
    return letters


def _presence_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tb.chunks(batches, most_rows=256):
        found = np.packbits(presence(*tb.text_buffer(batch.column("text"))).astype(bool), axis=1)
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "lang": batch.column("lang"),
                                          "grams": pa.array([row.tobytes() for row in found], pa.binary())})


def fit(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE,
        landmarks: int = LANDMARKS_PER_LANGUAGE) -> tuple[list[str], np.ndarray]:
    """Languages and their scoring matrix, from rows of (doc_id, text, lang) with a language.

    The fit uses a seeded sample of about ``per_language`` texts of each language, and
    ``landmarks`` of them as landmarks; what reaches the driver is a 4 KB row for each. With many
    languages each has fewer, so that about MAX_SAMPLE texts and MAX_LANDMARKS landmarks are used in
    all. The MAX_LANGUAGES most frequent languages are learned.
    """
    labelled = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("doc_id", "text", "lang")
    counts = labelled.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES).toPandas()
    if counts.empty:
        return [], np.zeros((1 << GRAM_BITS, 0), np.float32)
    per_language, landmarks = (max(1, min(n, most // len(counts))) for n, most in ((per_language, MAX_SAMPLE), (landmarks, MAX_LANDMARKS)))
    shares = labelled.sparkSession.createDataFrame([(lang, per_language / n) for lang, n in zip(counts["lang"], counts["count"].tolist())],
                                                   "lang string, share double")
    draw = F.pmod(F.xxhash64("doc_id", F.lit(5)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    sample = labelled.join(F.broadcast(shares), "lang").where(draw < F.col("share")).select("doc_id", "text", "lang")
    rows = sample.mapInArrow(_presence_rows, "doc_id long, lang string, grams binary").toPandas().sort_values(["doc_id", "grams"])
    languages = sorted(rows["lang"].unique())
    if not languages:
        return [], np.zeros((1 << GRAM_BITS, 0), np.float32)
    x = np.unpackbits(np.frombuffer(b"".join(rows["grams"]), np.uint8)).reshape(len(rows), -1).astype(np.float32)
    x /= np.sqrt(np.maximum(x.sum(1, keepdims=True), 1))
    y = (rows["lang"].to_numpy()[:, None] == np.array(languages)).astype(np.float64)
    marks = x[rows.groupby("lang").cumcount().to_numpy() < landmarks]
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    good = values > 1e-6 * values.max()
    whiten = vectors[:, good] / np.sqrt(values[good])
    features = (x @ marks.T) @ whiten
    weights = np.linalg.solve(features.T @ features + RIDGE * np.eye(features.shape[1]), features.T @ y)
    return languages, (marks.T @ (whiten @ weights)).astype(np.float32)


def _best(languages: list[str], matrix: np.ndarray, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each text whether it has a letter, the number of its language (the last is unknown), and the score."""
    data, offsets = tb.text_buffer(texts)
    letters = _has_letter(data, offsets)
    best, score = np.full(len(letters), len(languages)), np.zeros(len(letters))
    if languages and letters.any():
        grams = presence(data, offsets)[letters]
        scores = grams @ matrix / np.sqrt(grams.sum(1, keepdims=True))
        best[letters], score[letters] = scores.argmax(1), np.clip(scores.max(1), 0, 1)
    return letters, best, score


def _predict(languages: list[str], matrix: np.ndarray, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = np.array([*languages, UNKNOWN], object)
    for batch in tb.chunks(batches, most_rows=256):
        _, best, score = _best(languages, matrix, batch.column("text"))
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "lang_pred": pa.array(names[best], pa.string()), "score": score})


def predict(documents: DataFrame, languages: list[str], matrix: np.ndarray) -> DataFrame:
    """doc_id, lang_pred and score (0 to 1) of every text; ``und`` with score 0 where no letter is."""
    return documents.select("doc_id", "text").mapInArrow(partial(_predict, languages, matrix), "doc_id long, lang_pred string, score double")


def _fill(languages: list[str], matrix: np.ndarray, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = np.array([*languages, None], object)
    for batch in tb.chunks(batches, most_rows=256):
        letters, best, _ = _best(languages, matrix, batch.column("text"))
        lang = pc.coalesce(batch.column("lang").cast(pa.string()), pa.array(names[best], pa.string()))
        yield batch.set_column(batch.schema.get_field_index("lang"), "lang", lang).filter(pa.array(letters))


def with_language(documents: DataFrame) -> DataFrame:
    """The documents that hold a letter, with a missing ``lang`` predicted from those that have one.

    All columns stay as they are, whatever their names; equal rows and rows without an id stay too.
    Where no document has a language, ``lang`` stays null.
    """
    model = fit(documents.select(F.coalesce("doc_id", F.xxhash64("text")).alias("doc_id"), "text", "lang"))
    return documents.mapInArrow(partial(_fill, *model), documents.schema)


def held_out(share: int) -> F.Column:
    """True for the documents that no model learns from: one in ``share``, by the id's checksum."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % share == 2


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from three quarters of them."""
    documents = read_table(spark, data_dir, "documents")
    found = predict(documents, *fit(documents.where(~held_out(4))))
    return found.select("doc_id", held_out(4).alias("held_out"), "lang_pred", "score")

"""Personal data by bootstrapped contextual extraction.

Emails, IP addresses, card and phone numbers with a fixed form are the seeds. The words around them
are lexical patterns. Patterns and the values they surround form a graph, in which a pattern is worth as
much as the share of known values among its own, and a value as much as its best pattern, round by
round. Values that look like identifiers but have no fixed form are added where a pattern of high
confidence surrounds them.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import textbytes as tb
from starmart.llm.storage import free_name, stored
from starmart.sources.tables import read_table

KINDS = ["email", "ip", "card", "phone"]
ROUNDS = 3
MIN_CONFIDENCE = 0.6
MIN_VALUES = 3
MIN_DIGITS = 4

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does; saying so keeps long runs of digits linear.
IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
# Groups of digits with at most a space, a bracket or another sign between them, as in (555) 123-4567.
NUMBER = re.compile(r"(?<![\w])\(?[0-9]++(?:(?:\)[\x20-]?|\x20?\(|[\x20.:/-])[0-9]++)*+")
WORD = re.compile(r"\w+")
DIGITS = "0123456789"
ALIKE = str.maketrans(DIGITS, "0" * 10)
EDGES = "\"'()[]{}<>,;:!?.|"

MENTIONS = "array<struct<kind:int,start:int,end:int,value:long,patterns:array<long>>>"
SPANS = "array<struct<start:int,kind:int,end:int>>"


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = done + len(text[done:at].rstrip(LOCAL))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        done = domain.end() if domain else at + 1
        if domain:
            yield start, done
        at = text.find("@", done)


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[::-2]))) % 10 == 0


def fixed_forms(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of everything with a fixed form, in code points."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for match in IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (p.lstrip("0") for p in match[0].split("."))):
            found.append((match.start(), 1, match.end()))
    for match in CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 12 <= len(digits) <= 19 and _luhn(digits):
            found.append((match.start(), 2, match.end()))
    for match in PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, match[0])) <= 15:
            found.append((match.start(), 3, match.end()))
    return sorted(found)


def _likely_words(data: np.ndarray, offsets: np.ndarray) -> dict[int, list[tuple[int, int]]]:
    """For each text, its words with a letter that could be identifiers, in code points: an @ or several digits."""
    starts, ends, word_offsets = tb.word_spans(data, offsets)
    digits = np.concatenate([[0], np.cumsum((data >= 0x30) & (data <= 0x39))])
    letters = np.concatenate([[0], np.cumsum((data > 0x7F) | (tb.LOWER[data] >= 0x61) & (tb.LOWER[data] <= 0x7A))])
    at = np.concatenate([[0], np.cumsum(data == 0x40)])
    likely = np.flatnonzero((letters[ends] > letters[starts]) & ((digits[ends] - digits[starts] >= MIN_DIGITS) | (at[ends] > at[starts])))
    points = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
    row = np.searchsorted(word_offsets, likely, side="right") - 1
    base = points[offsets[row]]
    found: dict[int, list[tuple[int, int]]] = {}
    for r, a, b in zip(row.tolist(), (points[starts[likely]] - base).tolist(), (points[ends[likely]] - base).tolist()):
        found.setdefault(r, []).append((a, b))
    return found


def _digit_groups(text: str) -> Iterator[tuple[int, int]]:
    """Numbers of several digits, whole with the spaces, brackets, dots and hyphens inside them."""
    for match in NUMBER.finditer(text):
        value = match[0]
        if match.end() < len(text) and text[match.end()].isalpha():  # the last digits begin a word
            value = value.rstrip(DIGITS).rstrip(" ().:/-")
        start = match.start() + (value[:1] == "(" and ")" not in value)
        if sum(map(value.count, DIGITS)) >= MIN_DIGITS:
            yield start, match.start() + len(value)


def _candidates(text: str, fixed: list[tuple[int, int, int]], words: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """What looks like an identifier and has no fixed form; nothing overlaps."""
    taken, found = bytearray(len(text)), []
    for start, _, end in fixed:
        taken[start:end] = b"\1" * (end - start)
    trimmed = ((a + len(text[a:b]) - len(text[a:b].lstrip(EDGES)), a + len(text[a:b].rstrip(EDGES))) for a, b in words)
    for start, end in chain(trimmed, _digit_groups(text)):
        if start < end and taken.find(1, start, end) < 0:
            taken[start:end] = b"\1" * (end - start)
            found.append((start, end))
    return found


class _Contexts:
    """The patterns around places of one text: the two words before, and the words on either side; digits count as alike."""

    def __init__(self, text: str):
        self._text = text
        spans = [match.span() for match in WORD.finditer(text)]
        self._starts, self._ends = [a for a, _ in spans], [b for _, b in spans]
        self._names: dict[int, str] = {}

    def _name(self, word: int) -> str:
        """The word's hash, taken once, so that very long words cost no more than short ones."""
        if word not in self._names:
            text = self._text[self._starts[word]:self._ends[word]].lower().translate(ALIKE)
            self._names[word] = xxhash.xxh64_hexdigest(text)
        return self._names[word]

    def patterns(self, start: int, end: int) -> list[int]:
        before, after = bisect_right(self._ends, start), bisect_left(self._starts, end)
        named = [f"{self._name(before - 2)} {self._name(before - 1)} _"] if before > 1 else []
        if before and after < len(self._starts):
            named.append(f"{self._name(before - 1)} _ {self._name(after)}")
        return [xxhash.xxh64_intdigest(name) - 2**63 for name in named]


def _mentions(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct({"kind": pa.int32(), "start": pa.int32(), "end": pa.int32(), "value": pa.int64(), "patterns": pa.list_(pa.int64())}))
    for batch in tb.chunks(batches):
        texts = batch.column("text")
        data, offsets = tb.text_buffer(texts)
        likely = _likely_words(data, offsets)
        worth = tb.sums_between((data == 0x40) | (data >= 0x30) & (data <= 0x39), offsets) > 0
        rows = [[] for _ in range(batch.num_rows)]
        for row in np.flatnonzero(worth).tolist():
            text = texts[row].as_py()
            fixed = fixed_forms(text)
            found = [(kind_, a, b) for a, kind_, b in fixed] + [(None, a, b) for a, b in _candidates(text, fixed, likely.get(row, []))]
            if found:
                context = _Contexts(text)
                rows[row] = [{"kind": k, "start": a, "end": b, "value": xxhash.xxh64_intdigest(text[a:b].lower()) - 2**63,
                              "patterns": context.patterns(a, b)} for k, a, b in found]
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "text_key": batch.column("text_key"), "mentions": pa.array(rows, kind)})


def confident_patterns(mentions: DataFrame, rounds: int = ROUNDS, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """(pattern, kind) of the patterns that surround known values often enough.

    ``mentions`` has one row for each (pattern, value, kind); kind is null for values without a fixed
    form. Patterns around fewer than MIN_VALUES different values say nothing.
    """
    edges = stored(mentions.groupBy("pattern", "value").agg(F.min("kind").alias("kind")), "graph")
    known = F.col("kind").isNotNull().cast("double")
    scores = None
    for _ in range(rounds):
        linked = edges.withColumn("worth", known) if scores is None else (
            edges.join(scores, "value", "left").withColumn("worth", F.greatest(known, F.coalesce("score", F.lit(0.0)))))
        patterns = linked.groupBy("pattern").agg(
            (F.sum("worth") / (F.count("*") + 1)).alias("confidence"), F.count("*").alias("values"), F.mode("kind", True).alias("kind"))
        patterns = patterns.where((F.col("values") >= MIN_VALUES) & F.col("kind").isNotNull())
        scores = edges.where("kind IS NULL").join(patterns.drop("kind"), "pattern").groupBy("value").agg(F.max("confidence").alias("score"))
    return patterns.where(F.col("confidence") >= min_confidence).select("pattern", "kind")


def _found(documents: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The mentions in each text, and for each text_key the spans that confident patterns add."""
    keyed = documents.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    found = stored(keyed.mapInArrow(_mentions, f"doc_id long, text_key long, mentions {MENTIONS}"), "mentions")
    single = found.select("text_key", F.explode("mentions").alias("m")).select("text_key", "m.*")
    linked = single.withColumn("pattern", F.explode("patterns"))
    good = confident_patterns(linked.select("pattern", "value", "kind"))
    spans = linked.where("kind IS NULL").drop("kind").join(good, "pattern").groupBy("text_key", "start", "end").agg(F.min("kind").alias("kind"))
    return found, spans.groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("start", "kind", "end"))).alias("added"))


def personal_data(documents: DataFrame) -> DataFrame:
    """doc_id, ``fixed`` and ``added``: spans (start, kind, end) in code points, ordered, kind as in KINDS.

    Null and empty texts have none. Rows that share an id are searched each by itself. Only texts with
    a digit or an @ are searched one by one.
    """
    found, added = _found(documents)
    fixed = F.transform(F.filter("mentions", lambda m: m["kind"].isNotNull()), lambda m: F.struct(m["start"], m["kind"], m["end"]))
    return found.select("doc_id", "text_key", F.array_sort(fixed).alias("fixed")).join(added, "text_key", "left").select(
        "doc_id", "fixed", F.coalesce("added", F.expr("array()").cast(SPANS)).alias("added"))


def _written(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def document_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of personal data in every document."""
    found = personal_data(read_table(spark, data_dir, "documents"))
    counts = [F.size(F.array_remove(F.transform("fixed", lambda s: s["kind"] != kind), True)).cast("long").alias(f"n_{name}")
              for kind, name in enumerate(KINDS)]
    return found.select("doc_id", *counts, F.sha2(_written(F.col("fixed")).cast("binary"), 256).alias("base_sha256"),
                        _written(F.array_sort(F.concat("fixed", "added"))).alias("spans"))


def _mask(added: str, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tb.chunks(batches):
        texts = batch.column("text").to_pylist()
        for row, more in enumerate(batch.column(added).to_pylist()):
            spans = fixed_forms(texts[row] or "") + [(m["start"], m["kind"], m["end"]) for m in more or ()]
            done, parts = 0, []
            for start, kind, end in sorted(spans):
                if start >= done:
                    parts += [texts[row][done:start], f"[{KINDS[kind]}]"]
                done = max(done, end)
            if parts:
                texts[row] = "".join(parts) + texts[row][done:]
        columns = {name: batch.column(name) for name in batch.schema.names if name != added}
        yield pa.RecordBatch.from_pydict(columns | {"text": pa.array(texts, pa.string())})


def masked_documents(documents: DataFrame) -> DataFrame:
    """The documents with each piece of personal data replaced by its kind in brackets.

    Every row is masked by itself, whatever its id. Spans that contexts add are joined by the text's
    hash; they are few, so Spark can broadcast them, and shuffles the texts only if they are not.
    """
    key, added = free_name(documents, "text_key"), free_name(documents, "added")
    spans = stored(_found(documents.select("doc_id", "text"))[1].select(F.col("text_key").alias(key), F.col("added").alias(added)), "added-spans")
    joined = documents.withColumn(key, F.xxhash64("text")).join(spans, key, "left").select(*documents.columns, added)
    return joined.mapInArrow(partial(_mask, added), documents.schema)

"""Line-first cleaning: lines are judged one by one, and documents by how much text their lines lose.

A line is removed when it breaks one of these rules:

* punctuation: words end in repeated marks (``!!``), or the line is of some length, has no sentence
  end anywhere and does not end like prose;
* navigation: separators such as ``|`` stand between short entries, or it is one of several short lines
  in a row that do not end like prose;
* boilerplate: it repeats an earlier line, is full of symbols, or is short and holds a stock phrase of web pages.

A document is rejected when it is too short, repeats itself too much, or loses too large a share of
its words with the removed lines.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from starmart.llm import textbytes as tb
from starmart.sources.tables import read_table

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5
MAX_LOST_SHARE = 0.5
MAX_SYMBOL_SHARE = 0.3
MAX_SEPARATOR_SHARE = 0.3
MAX_SHOUTED_SHARE = 0.3
UNFINISHED_WORDS = 40
ENTRY_WORDS = 3
MENU_LINES = 5
MENU_LINE_WORDS = 4
MENU_LINE_CHARS = 40
PHRASE_LINE_WORDS = 25

SYMBOLS = b"#*$%&|<>"
SEPARATORS = "|>/·»•›→"
SENTENCE_ENDS = ".!?:;\"')…。！？”’»؟۔।"
PAUSES = ",，、،"
PHRASES = [b"all rights reserved", b"cookie policy", b"we use cookies", b"privacy policy", b"terms of use",
           b"terms of service", b"enable javascript", b"click here", b"sign up for our newsletter", b"lorem ipsum"]

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
SCHEMA = ("doc_id long, " + ", ".join(f"{name} long" for name in COUNTS)
          + ", n_lost_words long, base_failed boolean, kept boolean, clean_text string")


def _table(marks: bytes) -> np.ndarray:
    found = np.zeros(256, bool)
    found[list(marks)] = True
    return found


def _last_characters(data: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The UTF-8 bytes of the character before each end, as one number."""
    found, more = np.zeros(len(ends), np.uint32), np.ones(len(ends), bool)
    for back in range(4):
        byte = data[np.maximum(ends - 1 - back, 0)]
        found |= np.where(more, byte, 0).astype(np.uint32) << np.uint32(8 * back)
        more &= (byte & 0xC0) == 0x80
    return found


def _is_any(characters: np.ndarray, marks: str) -> np.ndarray:
    return np.isin(characters, np.array([int.from_bytes(mark.encode(), "big") for mark in marks], np.uint32))


def _in_long_runs(flags: np.ndarray, rows: np.ndarray, length: int) -> np.ndarray:
    """Which flags are set in runs of at least ``length`` within one row."""
    edge = np.flatnonzero(np.concatenate([[True], (flags[1:] != flags[:-1]) | (rows[1:] != rows[:-1]), [True]])) if len(flags) else np.zeros(1, int)
    size = np.diff(edge)
    return flags & np.repeat(size >= length, size)


def _repeated(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    ordered = np.sort(keys)
    return tb.member(keys, np.unique(ordered[1:][ordered[1:] == ordered[:-1]])) >= 0


def _not_first(keys: np.ndarray) -> np.ndarray:
    """Which keys equal an earlier one."""
    again = np.ones(len(keys), bool)
    again[np.unique(keys, return_index=True)[1]] = False
    return again


def _phrase_places(data: np.ndarray) -> np.ndarray:
    text, places = tb.LOWER[data].tobytes(), []
    for phrase in PHRASES:
        at = text.find(phrase)
        while at >= 0:
            places.append(at)
            at = text.find(phrase, at + 1)
    return np.array(places, np.int64)


def judge(data: np.ndarray, offsets: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
    """Counts and verdicts for each text, and which bytes remain after removing bad lines."""
    rows = len(offsets) - 1
    starts, ends, word_offsets = tb.word_spans(data, offsets)
    word_row, n_words = tb.rows_of(word_offsets), np.diff(word_offsets)
    code_points = (data & 0xC0) != 0x80
    salt = tb.mixed(np.arange(1, rows + 1, dtype=np.uint64))

    windows = tb.window_starts(word_offsets, REPEAT_WINDOW)
    hashes = tb.Hashes(tb.word_hashes(data, starts, ends)).spans(windows, windows + REPEAT_WINDOW)
    twice = windows[_repeated(hashes ^ salt[word_row[windows]])]
    repeats = tb.covered(len(starts), twice, twice + REPEAT_WINDOW)

    breaks = np.zeros(len(data) + 1, bool)
    breaks[1:] = data == 0x0A
    breaks[offsets] = True
    line_starts = np.flatnonzero(breaks)[:-1]
    line_ends = np.append(line_starts[1:], len(data))[:len(line_starts)]
    text_ends = line_ends - ((line_ends > line_starts) & (data[line_ends - 1] == 0x0A) if len(data) else 0)
    line_words = np.searchsorted(starts, np.append(line_starts, len(data)))
    words = np.diff(line_words)
    full = np.flatnonzero(words)
    line_row = np.searchsorted(offsets, line_starts, side="right") - 1
    line_hash = tb.word_hashes(data, line_starts[full], text_ends[full]) ^ salt[line_row[full]]
    again = np.zeros(len(words), bool)
    again[full] = _not_first(line_hash)

    edges = np.append(line_starts, len(data))
    last = _last_characters(data, ends)
    shouted = (ends - starts > 1) & (last == 0x21) & (data[ends - 2] == 0x21)
    stops = _is_any(last, SENTENCE_ENDS)
    share = lambda flags: tb.sums_between(flags, line_words) / np.maximum(words, 1)
    symbols = _table(SYMBOLS)[data]
    points = np.concatenate([[0], np.cumsum(code_points)])
    separator = _is_any(last, SEPARATORS) & (points[ends] - points[starts] == 1)
    separators = tb.sums_between(separator, line_words)
    entries = (separators > 1) & (words - separators <= ENTRY_WORDS * (separators + 1))
    open_end = ~(stops | _is_any(last, PAUSES))[line_words[full + 1] - 1]
    short = open_end & (words[full] <= MENU_LINE_WORDS) & (points[text_ends[full]] - points[line_starts[full]] <= MENU_LINE_CHARS)
    menu = np.zeros(len(words), bool)
    menu[full] = _in_long_runs(short, line_row[full], MENU_LINES)
    phrases = np.zeros(len(words), bool)
    phrases[np.searchsorted(line_starts, _phrase_places(data), side="right") - 1] = True
    bad = ((share(shouted) > MAX_SHOUTED_SHARE)
           | ((words >= UNFINISHED_WORDS) & (share(stops) == 0))
           | (share(separator) > MAX_SEPARATOR_SHARE) | entries | menu
           | (tb.sums_between(symbols, edges) > MAX_SYMBOL_SHARE * np.maximum(words, 1))
           | again | (phrases & (words <= PHRASE_LINE_WORDS))) & (words > 0)

    lost = np.bincount(line_row, weights=words * bad, minlength=rows).astype(np.int64)
    n_repeat = tb.sums_between(repeats, word_offsets)
    failed = (n_words < MIN_WORDS) | (100 * n_repeat > MAX_REPEATED_PERCENT * n_words)
    found = {
        "n_words": n_words, "word_chars": tb.sums_between(code_points & ~tb.SPACE[data], offsets),
        "n_symbols": tb.sums_between(symbols, offsets),
        "n_dup_lines": np.bincount(line_row, weights=again, minlength=rows).astype(np.int64),
        "n_repeat_words": n_repeat, "n_lost_words": lost, "base_failed": failed,
        "kept": ~failed & (lost <= MAX_LOST_SHARE * n_words),
    }
    return found, np.repeat(~bad, line_ends - line_starts)


def _clean(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in tb.chunks(batches):
        data, offsets = tb.text_buffer(batch.column("text"))
        found, keep = judge(data, offsets)
        yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), **found,
                                          "clean_text": tb.kept_texts(data, offsets, keep, pa.string())})


def clean_lines(documents: DataFrame) -> DataFrame:
    """One row per document: its counts, whether it is kept, and its text without the removed lines.

    Needs doc_id and text; a null or empty text has counts of 0 and is not kept. Every line ends
    with its own line feed, so removing lines joins nothing.
    """
    return documents.select("doc_id", "text").mapInArrow(_clean, SCHEMA)


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return clean_lines(read_table(spark, data_dir, "documents")).select("doc_id", *COUNTS, "base_failed", "kept", "n_lost_words")

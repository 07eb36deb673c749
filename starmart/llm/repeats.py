"""Finding every long window of a corpus that also starts earlier, without shuffling all windows.

A window is represented by its anchor, the gram in it with the smallest hash. Neighbouring windows
mostly share their anchor and form one region, so a corpus has far fewer regions than windows. Regions
are sorted by anchor: a region equal to an earlier one repeats as a whole, and a region whose anchor
stands nowhere else is new as a whole. Only where equal anchors stand in different surroundings,
mostly at the ends of copied passages, the same is done again window by window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm import textbytes as tb
from starmart.llm.storage import stored

#: Turns a string column into 64-bit element values and each text's offsets.
Elements = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

#: ``place`` packs where a region starts in its text and of how many windows it consists.
REGIONS = "anchor long, region long, doc_id long, place long"
POSITION_BITS = np.uint64(31)


def _least_in(values: np.ndarray, width: int) -> np.ndarray:
    """For each place, where the smallest of the next ``width`` values is; the first of equals."""
    if len(values) < width:
        return np.zeros(0, np.int64)
    keys = values >> POSITION_BITS << POSITION_BITS | np.arange(len(values), dtype=np.uint64)
    span = 1
    while 2 * span <= width:
        keys = np.minimum(keys[:-span], keys[span:])
        span *= 2
    if span < width:
        keys = np.minimum(keys[:span - width], keys[width - span:])
    return (keys & ((np.uint64(1) << POSITION_BITS) - np.uint64(1))).astype(np.int64)


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Where any of the columns differs from the row before; true for the first row."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return new


def _later(new: np.ndarray, doc: np.ndarray, same_document: bool) -> np.ndarray:
    """Which rows have an equal region earlier; ``new`` tells where regions change in the order of places."""
    return ~new if same_document else doc > doc[np.flatnonzero(new)][np.cumsum(new) - 1]


def _regions(elements: Elements, length: int, gram: int, same_document: bool,
             batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regions of whole texts, or of the windows in ``spans`` where that column exists.

    A region that repeats an earlier one of the same chunk is settled here: its place is negative and
    its anchor is random, so that common passages reach no task in great numbers.
    """
    for batch in tb.chunks(batches):
        values, offsets = elements(batch.column("text"))
        windows = tb.window_starts(offsets, length)
        if "spans" in batch.schema.names:
            windows = windows[tb.covered(len(values), *tb.span_bounds(batch.column("spans"), offsets, 1))[windows]]
        if not len(windows):
            continue
        hashes = tb.Hashes(values)
        at = np.arange(len(values) - gram + 1)
        grams = hashes.spans(at, at + gram)
        anchor = _least_in(grams, length - gram + 1)[windows]
        first = np.flatnonzero(_changes(anchor))
        start, n, anchor = windows[first], np.diff(np.append(first, len(windows))), grams[anchor[first]]
        region = hashes.spans(start, start + n - 1 + length)
        row = np.searchsorted(offsets, start, side="right") - 1
        doc = batch.column("doc_id").to_numpy()[row]
        place = start - offsets[row] << 32 | n
        order = np.lexsort((place, doc, region))
        again = np.zeros(len(order), bool)
        again[order] = _later(_changes(region[order]), doc[order], same_document)
        anchor[again] = tb.mixed(region[again] ^ tb.mixed((doc[again] + place[again]).astype(np.uint64)))
        yield pa.RecordBatch.from_pydict({"anchor": anchor.view(np.int64), "region": region.view(np.int64), "doc_id": doc,
                                          "place": np.where(again, -place, place)})


def _settle(same_document: bool, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """From rows ordered by anchor, region, document and place: repeated regions, and open ones.

    Rows are handled as they come, however many share an anchor: only the first row of the last region
    is taken along. An anchor that goes on in the next batch counts as having different surroundings,
    which costs a second look and changes no result.
    """
    taken: list[np.ndarray] = []
    for batch in batches:
        columns = [column.to_numpy() for column in batch.columns]
        if not len(columns[0]):
            continue
        if taken:
            columns = [np.concatenate(side) for side in zip(taken, columns)]
        anchor, region, doc, place = columns
        new = _changes(anchor, region)
        again = _later(new, doc, same_document) | (place < 0)
        groups = np.flatnonzero(_changes(anchor))
        mixed = np.minimum.reduceat(region, groups) != np.maximum.reduceat(region, groups)
        if not same_document:
            mixed &= np.minimum.reduceat(doc, groups) != np.maximum.reduceat(doc, groups)
        mixed[-1] = True
        mixed[0] |= bool(taken)
        out = again | np.repeat(mixed, np.diff(np.append(groups, len(anchor))))
        out[:len(taken) > 0] = False
        first = np.flatnonzero(new)[-1:]
        taken = [column[first] for column in columns]
        yield pa.RecordBatch.from_pydict({"doc_id": doc[out], "place": np.abs(place[out]), "repeated": again[out]})


def _search(texts: DataFrame, elements: Elements, length: int, gram: int, same_document: bool) -> DataFrame:
    regions = texts.mapInArrow(partial(_regions, elements, length, gram, same_document), REGIONS)
    ordered = regions.repartition("anchor").sortWithinPartitions("anchor", "region", "doc_id", "place")
    return ordered.mapInArrow(partial(_settle, same_document), "doc_id long, place long, repeated boolean")


def with_spans(texts: DataFrame, places: DataFrame) -> DataFrame:
    """Adds ``spans``, each text's places or null."""
    return texts.join(places.groupBy("doc_id").agg(F.collect_list("place").alias("spans")), "doc_id", "left")


def repeated_windows(texts: DataFrame, elements: Elements, length: int, gram: int, same_document: bool) -> DataFrame:
    """The texts (doc_id, text) with ``spans``: where runs of windows lie that also start earlier.

    Earlier means in a document with a smaller doc_id; with ``same_document`` an earlier start in the
    same document counts too. Windows are compared by 64-bit hashes.
    """
    found = stored(_search(texts, elements, length, gram, same_document), "regions")
    unclear = with_spans(texts, found.where("NOT repeated"))
    single = stored(_search(unclear, elements, length, length, same_document), "windows")
    return with_spans(texts, found.union(single).where("repeated"))

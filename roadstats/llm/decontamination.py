"""Finding benchmark passages in documents with a Wu-Manber search for many strings at once."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadstats.llm.shared import cut_lineage

#: Lower-cases A-Z and turns every ASCII character that isn't a letter or digit into a space.
_WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if b >= 0x80 or 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A else 0x20
    for b in range(256))
#: Between texts: no window holds it, so no match runs from one text into the next.
_GAP = b"\n" * 8
_HASH_BITS = 18
_MIX = np.uint64(0x9E3779B97F4A7C15)
#: Windows are searched in classes by length, each with the skips its shortest window allows.
_LENGTH_CLASSES = (3, 8, 24, 48)
#: Bytes of normalised text searched at once, and the stretch of it that one cursor covers.
_BUFFER, _STRETCH = 4 << 20, 4096

RESULT = "struct<n_words:bigint,hits:array<struct<start:int,end:int>>,item_ids:array<string>>"


def normalise(text: str | None) -> bytes:
    """The text's words in lower case, each between single spaces; empty without words."""
    words = (text or "").encode().translate(_WORD_BYTES).split()
    return b" " + b" ".join(words) + b" " if words else b""


def _blocks(data: bytes) -> np.ndarray:
    """The eight bytes from each position of ``data`` as one number."""
    return np.ndarray((max(0, len(data) - 7),), "<u8", data, strides=(1,))


class _LengthClass:
    """Wu-Manber tables for windows of similar length."""

    def __init__(self, text: bytes, starts: np.ndarray, ends: np.ndarray, items: np.ndarray):
        self.length = int((ends - starts).min())
        self.block = min(8, self.length)
        self.mask = np.uint64((1 << 8 * self.block) - 1)
        blocks = _blocks(text)
        #: How far a cursor may move on after it sees a block; 0 where a window may end.
        self.shift = np.full(1 << _HASH_BITS, self.length - self.block + 1, np.int32)
        for skip in range(self.length - self.block, -1, -1):
            self.shift[self._hash(blocks[starts + (self.length - self.block - skip)])] = skip
        keys = self._bucket(blocks, starts)
        order = np.argsort(keys, kind="stable")
        self.keys, self.starts, self.ends, self.items = keys[order], starts[order], ends[order], items[order]

    def _hash(self, blocks: np.ndarray) -> np.ndarray:
        return ((blocks & self.mask) * _MIX) >> np.uint64(64 - _HASH_BITS)

    def _bucket(self, blocks: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Bucket of the windows that start at ``starts``: their suffix block, told apart further by their prefix."""
        suffix = blocks[starts + (self.length - self.block)] & self.mask
        return (suffix * _MIX) ^ (blocks[starts] & self.mask)

    def candidates(self, blocks: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Where windows may start, and the first and last rows of their buckets; one cursor walks each stretch."""
        reach = self.length - self.block
        cursors = np.arange(reach, len(blocks), _STRETCH)
        ends = np.minimum(cursors + _STRETCH, len(blocks))
        found = []
        while cursors.size:
            shift = self.shift[self._hash(blocks[cursors])]
            found.append(cursors[shift == 0])
            cursors = cursors + np.maximum(shift, 1)
            going = cursors < ends
            cursors, ends = cursors[going], ends[going]
        starts = np.concatenate(found) - reach if found else np.empty(0, np.int64)
        keys = self._bucket(blocks, starts)
        first, last = np.searchsorted(self.keys, keys, "left"), np.searchsorted(self.keys, keys, "right")
        real = first < last
        return starts[real], first[real], last[real]


class BenchmarkWindows:
    """Every window of consecutive benchmark words, ready to be searched for."""

    def __init__(self, items: Iterable[tuple[object, str | None]], window: int):
        self.item_ids, texts, starts, ends, owners, offset = [], [], [], [], [], 0
        for item_id, text in items:
            normal = normalise(text)
            if not normal:
                continue
            spaces = np.flatnonzero(np.frombuffer(normal, np.uint8) == 0x20) + offset
            size = min(window, len(spaces) - 1)
            starts.append(spaces[:-size])
            ends.append(spaces[size:] + 1)
            owners.append(np.full(len(spaces) - size, len(self.item_ids)))
            self.item_ids.append(None if item_id is None else str(item_id))
            texts.append(normal + _GAP)
            offset += len(normal) + len(_GAP)
        self.text, self.classes = b"".join(texts), []
        if texts:
            starts, ends, owners = map(np.concatenate, (starts, ends, owners))
            classes = np.searchsorted(_LENGTH_CLASSES, ends - starts, "right")
            for k in np.unique(classes):
                self.classes.append(_LengthClass(self.text, starts[classes == k], ends[classes == k], owners[classes == k]))

    def search(self, texts: list[bytes]) -> dict[int, list[tuple[int, int, int]]]:
        """For each of the normalised ``texts`` with occurrences: start and end word of each, and the item's number."""
        data = _GAP.join([*texts, b""])
        blocks, found = _blocks(data), {}
        begins = np.cumsum([0, *(len(t) + len(_GAP) for t in texts)])
        for windows in self.classes:
            for start, first, last in zip(*(x.tolist() for x in windows.candidates(blocks))):
                for row in range(first, last):
                    a, b = int(windows.starts[row]), int(windows.ends[row])
                    if data[start:start + b - a] == self.text[a:b]:
                        k = int(np.searchsorted(begins, start, "right")) - 1
                        found.setdefault(k, []).append((start - int(begins[k]), b - a, int(windows.items[row])))
        result = {}
        for k, places in found.items():
            spaces = np.flatnonzero(np.frombuffer(texts[k], np.uint8) == 0x20)
            start, length, item = np.array(places).T
            words = np.searchsorted(spaces, start), np.searchsorted(spaces, start + length - 1)
            result[k] = list(zip(*(x.tolist() for x in (*words, item))))
        return result


def merge_spans(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same words as few spans, in order."""
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _scan(windows: BenchmarkWindows, texts: pa.Array, earlier: pa.Array) -> pa.Array:
    rows, waiting, size = [], [], 0

    def flush() -> None:
        found = windows.search(waiting)
        for k, text in enumerate(waiting):
            before = earlier[len(rows)].as_py() or {"hits": [], "item_ids": []}
            spans = [(start, end) for start, end, _ in found.get(k, ())]
            spans += [(hit["start"], hit["end"]) for hit in before["hits"]]
            items = {windows.item_ids[item] for _, _, item in found.get(k, ())} | set(before["item_ids"])
            rows.append({"n_words": max(0, text.count(b" ") - 1),
                         "hits": [{"start": start, "end": end} for start, end in merge_spans(spans)],
                         "item_ids": sorted(items, key=lambda item: (item is None, item))})

    for text in texts:
        waiting.append(normalise(text.as_py()))
        size += len(waiting[-1])
        if size >= _BUFFER:
            flush()
            waiting, size = [], 0
    flush()
    return pa.array(rows, _ARROW_RESULT)


_ARROW_RESULT = pa.struct([
    ("n_words", pa.int64()),
    ("hits", pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))),
    ("item_ids", pa.list_(pa.string()))])


def find_benchmark_passages(documents: DataFrame, benchmark: DataFrame, text_column: str = "text",
                            item_column: str = "item_id", item_text_column: str = "text",
                            window: int = 10, words_at_once: int = 4_000_000) -> DataFrame:
    """Mark the words of every document that repeat ``window`` consecutive words of a benchmark item.

    Words are runs of ASCII letters and digits and all non-ASCII characters, with
    A-Z lower-cased; an item of fewer words is one window. Returns all columns of
    ``documents`` and a struct ``contamination``: ``n_words``, ``hits`` (merged word
    spans, the end excluded) and the ``item_ids`` found, as sorted strings.

    The search tables are built from up to ``words_at_once`` benchmark words and
    sent to the executors (some 40 bytes a word); a larger benchmark is searched
    for in several passes. Null and empty texts have no words. An item without
    words is never found, and an item without an id is reported as null.
    """
    items = benchmark.select(F.col(item_column).alias("item"), F.col(item_text_column).alias("text"))
    words = items.agg(F.sum(F.length("text"))).first()[0] or 0
    passes = 1 + words // (2 * words_at_once)
    columns = [c for c in documents.columns if c != "contamination"]
    result = documents.select(*columns, F.lit(None).cast(RESULT).alias("contamination"))
    for k in range(passes):
        part = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(passes)) == k)
        tables = documents.sparkSession.sparkContext.broadcast(BenchmarkWindows(map(tuple, part.toLocalIterator()), window))

        @F.arrow_udf(RESULT)
        def scan(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
            for texts, earlier in batches:
                yield _scan(tables.value, texts, earlier)

        if k:
            result = cut_lineage(result)
        result = result.withColumn("contamination", scan(text_column, "contamination"))
    return result

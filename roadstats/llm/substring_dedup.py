"""Removal of long word passages that occur more than once, found by the k-mers that stand for their windows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roadstats.llm.shared import broadcast_if_small, cut_lineage

#: Words of a k-mer, and the multiplier of the polynomial hashes over word hashes.
KMER = 8
_BASE = 0x9E3779B97F4A7C15
_MIXERS = [np.uint64(m) for m in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F)]


class _WordHashes(dict):
    """Hashes of words seen so far; emptied between texts when it has grown large."""

    def __missing__(self, word: bytes) -> int:
        self[word] = value = xxh64_intdigest(word)
        return value

    def of(self, words: list[bytes]) -> np.ndarray:
        if len(self) > 500_000:
            self.clear()
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def ngram_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """A hash of every ``length`` consecutive words, built from runs of doubling length."""
    n = len(words) - length + 1
    total, offset, runs, width = np.zeros(n, np.uint64), 0, words, 1
    while True:
        factor = np.uint64(pow(_BASE, width, 1 << 64))
        if length & width:
            total = total * factor + runs[offset:offset + n]
            offset += width
        if 2 * width > length:
            return total
        runs = runs[:-width] * factor + runs[width:]
        width *= 2


def leftmost_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Position of the smallest of every ``width`` consecutive values, the first of equal ones."""
    best, covered = np.arange(len(values)), 1
    while covered < width:
        step = min(covered, width - covered)
        left, right = best[:-step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        covered += step
    return best


def anchors(words: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The k-mers that stand for all windows of a text: ``kmer``, ``context``, first window and number of windows.

    Each window is assigned to its smallest k-mer, which depends on the window's words
    alone, so equal windows have equal k-mers wherever they occur. ``context`` covers
    all words of the windows assigned to the k-mer here, and its place among them.
    """
    kmers = ngram_hashes(words, KMER)
    best = leftmost_minima(kmers, window - KMER + 1)
    first = np.flatnonzero(np.r_[True, best[1:] != best[:-1]])
    count = np.diff(np.r_[first, len(best)])
    windows, place = ngram_hashes(words, window), best[first] - first
    context = (windows[first] * _MIXERS[0]) ^ (windows[first + count - 1] * _MIXERS[1])
    context = context + count.astype(np.uint64) * _MIXERS[2] + place.astype(np.uint64) * _MIXERS[3]
    return kmers[best[first]], context, first, count


def _signed(values: np.ndarray) -> np.ndarray:
    return values.astype(np.uint64).view(np.int64)


def _anchor_column(text_column: str, window: int):
    @F.arrow_udf("struct<kmer:array<bigint>,context:array<bigint>,first:array<int>,count:array<int>>")
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        known = _WordHashes()
        empty = np.empty(0, np.int64)
        for texts in batches:
            columns: tuple[list, ...] = ([], [], [], [])
            for text in texts:
                words = (text.as_py() or "").encode().split()
                found = anchors(known.of(words), window) if len(words) >= window else (empty,) * 4
                for column, values in zip(columns, (_signed(found[0]), _signed(found[1]), found[2], found[3])):
                    column.append(values)
            kinds = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
            yield pa.StructArray.from_arrays(
                [pa.array(c, pa.list_(k)) for c, k in zip(columns, kinds)], ["kmer", "context", "first", "count"])

    return find(text_column)


_PIECES = "array<struct<alone:boolean,core:bigint,start:int,windows:array<bigint>>>"


def _window_column(text_column: str, spans_column: str, window: int):
    """A hash of every window in the given spans, in pieces that share a ``core``.

    Of the words that a window has beside its k-mer, half or more stand on one side.
    The k-mer and that half are the window's core, so equal windows have equal cores,
    and the windows of one k-mer in a text have two cores at most.
    """
    half = (window - KMER + 1) // 2

    def pieces(words: np.ndarray, first: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, end and core of the left and of the right piece of each span; an empty piece ends at its start."""
        kmers, cores = ngram_hashes(words, KMER), ngram_hashes(words, KMER + half)
        kmer = first + kmers[first[:, None] + np.arange(window - KMER + 1)].argmin(axis=1)
        end, middle = first + count, np.clip(kmer - half + 1, first, first + count)
        return np.r_[first, middle], np.r_[middle, end], cores[np.r_[np.maximum(kmer - half, 0), np.minimum(kmer, len(cores) - 1)]]

    @F.arrow_udf(_PIECES)
    def find(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        known = _WordHashes()
        for texts, spans in batches:
            firsts, counts, alone = (spans.flatten().field(name).to_numpy(zero_copy_only=False) for name in ("first", "count", "alone"))
            ends = np.cumsum([0, *spans.value_lengths().to_pylist()])
            found: tuple[list, ...] = ([], [], [], [], [])
            for text, low, high in zip(texts, ends[:-1], ends[1:]):
                words = known.of((text.as_py() or "").encode().split())
                start, end, core = pieces(words, firsts[low:high], counts[low:high])
                real = end > start
                start, sizes = start[real], (end - start)[real]
                at = np.repeat(start - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
                for column, values in zip(found, (np.tile(alone[low:high], 2)[real], core[real], start, sizes, ngram_hashes(words, window)[at])):
                    column.append(values)
            alone, core, start, sizes, windows = (np.concatenate(c) if c else np.empty(0, np.int64) for c in found)
            windows = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)], pa.int32()), pa.array(_signed(windows)))
            rows = pa.StructArray.from_arrays(
                [pa.array(alone, pa.bool_()), pa.array(_signed(core)), pa.array(start, pa.int32()), windows],
                ["alone", "core", "start", "windows"])
            yield pa.ListArray.from_arrays(pa.array(np.cumsum([0, *map(len, found[0])]), pa.int32()), rows)

    return find(text_column, spans_column)


SPANS = "array<struct<start:int,end:int>>"
_ARROW_SPANS = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))


def _merge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """The same words as few spans, in order; all documents of a batch at once, laid out on one long line.

    A span comes as one number, its start in the upper and its end in the lower half.
    """
    for documents in batches:
        spans = documents.flatten().to_numpy()
        document = np.repeat(np.arange(len(documents)), documents.value_lengths())
        start, end = (x + (document << 32) for x in (spans >> 32, spans & 0xFFFFFFFF))
        order = np.argsort(start)
        start, reach = start[order], np.maximum.accumulate(end[order])
        opens = np.flatnonzero(np.r_[True, start[1:] > reach[:-1]][:len(start)])
        merged = pa.StructArray.from_arrays(
            [pa.array(x & 0xFFFFFFFF, pa.int32()) for x in (start[opens], reach[np.r_[opens[1:], len(start)][:len(opens)] - 1])], ["start", "end"])
        offsets = np.searchsorted(start[opens] >> 32, np.arange(len(documents) + 1))
        yield pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), merged)


_CUT = "struct<n_words:bigint,n_removed:bigint,removed:array<struct<start:int,end:int>>,kept_text:string>"


def _cut(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    kind = pa.struct([("n_words", pa.int64()), ("n_removed", pa.int64()),
                      ("removed", _ARROW_SPANS),
                      ("kept_text", pa.string())])
    for texts, repeated in batches:
        rows = []
        for text, spans in zip(texts, repeated):
            words = (text.as_py() or "").encode().split()
            merged = spans.as_py() or []
            kept, at = [], 0
            for span in merged:
                kept += words[at:span["start"]]
                at = span["end"]
            kept += words[at:]
            rows.append({"n_words": len(words), "n_removed": len(words) - len(kept),
                         "removed": merged,
                         "kept_text": b" ".join(kept).decode()})
        yield pa.array(rows, kind)


def remove_repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                             window: int = 35) -> DataFrame:
    """Remove every word that lies in ``window`` consecutive words which also start anywhere else.

    Returns all columns of ``documents`` and a struct ``passages``: ``n_words``,
    ``n_removed``, ``removed`` (word spans, the end excluded) and ``kept_text``, the kept
    words joined by single spaces. Words are split at ASCII white space and compared
    unchanged. Null, empty and short texts have no window and lose nothing; windows
    that overlap inside one text count as places of their own, and so do repeated rows.

    The edges of the graph are word k-mers. A window can only be repeated if the k-mer
    that stands for it is, which leaves about one k-mer in fourteen words to count.
    Where a repeated k-mer has the same surroundings at all its places, the path through
    it doesn't branch: it's repeated as a whole and kept as one span of source
    coordinates. Where paths branch, places with the same surroundings still repeat each
    other as a whole, and only different surroundings are compared window by window, with
    one place standing for all of each, if they share at least the half of a window
    around the k-mer.
    """
    if window < KMER:
        raise ValueError(f"a window needs at least {KMER} words")
    document = F.xxhash64(id_column, text_column)
    columns = [c for c in documents.columns if c != "passages"]
    marked = cut_lineage(documents.select(document.alias("document"), _anchor_column(text_column, window).alias("found")))
    places = marked.select("document", F.explode(F.arrays_zip(
        *(F.col(f"found.{c}").alias(c) for c in ("kmer", "context", "first", "count")))).alias("place")).select("document", "place.*")
    edges = places.groupBy("kmer").agg(
        F.count("*").alias("places"), F.min("context").alias("low"), F.max("context").alias("high"))
    repeated = broadcast_if_small(cut_lineage(
        edges.where("places > 1").select("kmer", (F.col("low") != F.col("high")).alias("branching"))))
    on_paths = cut_lineage(places.join(repeated, "kmer"))

    # Where paths branch, places with the same surroundings form one variant. One place of each stands for it.
    variants = cut_lineage(on_paths.where("branching").groupBy("kmer", "context").agg(
        F.count("*").alias("places"), F.min(F.struct("document", "first", "count")).alias("place")))
    compared = cut_lineage(variants.groupBy("place.document").agg(
        F.collect_set(F.struct("place.first", "place.count", (F.col("places") == 1).alias("alone"))).alias("spans")))
    several = broadcast_if_small(cut_lineage(variants.where("places > 1").select("kmer", "context")))
    pieces = cut_lineage(documents.select(document.alias("document"), text_column).join(
        broadcast_if_small(compared, "spans"), "document").select(
        "document", F.explode(_window_column(text_column, "spans", window)).alias("piece")).select("document", "piece.*"))
    cores = broadcast_if_small(cut_lineage(pieces.groupBy("core").count().where("count > 1").select("core")))
    single = cut_lineage(pieces.join(cores, "core", "left_semi").select(
        "document", "alone", "core", "start", F.posexplode("windows").alias("place", "hash")).select(
        "document", "alone", "core", (F.col("start") + F.col("place")).alias("start"), "hash"))

    # Windows with one hash are equal if their cores are, too. Where they aren't, both together tell windows apart.
    twice = cut_lineage(single.groupBy("hash").agg(
        F.count("*").alias("places"), F.min("core").alias("low"), F.max("core").alias("high")).where("places > 1"))
    equal = single.where("alone").join(broadcast_if_small(twice.where("low = high").select("hash")), "hash", "left_semi")
    clashing = single.join(broadcast_if_small(twice.where("low != high").select("hash")), "hash", "left_semi")
    told_apart = clashing.where("alone").join(
        clashing.groupBy("hash", "core").count().where("count > 1"), ["hash", "core"], "left_semi")
    confirmed = equal.select("document", "start").union(told_apart.select("document", "start")).select(
        "document", "start", (F.col("start") + window).alias("end"))

    whole = on_paths.where("not branching").select("document", "first", "count").union(
        on_paths.where("branching").join(several, ["kmer", "context"], "left_semi").select("document", "first", "count")).select(
        "document", F.col("first").alias("start"), (F.col("first") + F.col("count") + (window - 1)).alias("end"))
    span = F.shiftleft(F.col("start").cast("long"), 32).bitwiseOR(F.col("end").cast("long"))
    removed = broadcast_if_small(cut_lineage(
        whole.union(confirmed).groupBy("document").agg(F.collect_set(span).alias("spans"))
        .select("document", F.arrow_udf(_merge, SPANS)("spans").alias("passages_spans"))), "passages_spans")

    joined = documents.select(*columns, document.alias("passages_key")).join(
        removed.withColumnRenamed("document", "passages_key"), "passages_key", "left")
    return joined.select(*columns, F.arrow_udf(_cut, _CUT)(text_column, "passages_spans").alias("passages"))

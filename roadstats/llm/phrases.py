"""Phrases whose words stand together more often than chance would bring them.

Phrases are counted level by level: a phrase of k words can be frequent only if its
first k-1 and its last k-1 words are, so each level looks only where the level before
found frequent phrases. Every task pairs the ids of such phrases with the word that
follows. Ids of the most frequent ones are ranks, which address the cells of dense
count tiles directly.
"""

from __future__ import annotations

import string
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadstats.llm.shared import broadcast_if_small, cut_lineage

#: Characters that end a piece of text; no phrase crosses them.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
#: Turns A-Z into a-z, tabs into blanks and the ends of pieces into line ends.
PLAIN = bytes.maketrans(
    string.ascii_uppercase.encode() + b"\t" + PIECE_ENDS, string.ascii_lowercase.encode() + b" " + b"\n" * len(PIECE_ENDS))
#: The most frequent phrases of a level get ranks; a tile covers TILE x TILE of them.
RANKED, TILE = 4096, 1024
#: A tile with fewer pairs than one for this many of its cells is counted by sorting.
SPARSE = 16
#: Pairs that a task holds before it counts them.
PAIRS_AT_ONCE = 1_000_000
#: Named phrases that a task holds before it hands on their counts.
NAMES_AT_ONCE = 500_000
#: Tasks that rank the phrases of one group before the best of each are ranked together.
RANKING_TASKS = 64
#: Texts that are split into words together.
BLOCK_BYTES, ROWS_AT_ONCE = 1 << 22, 1000
#: log2 of the most bits in the filter of frequent phrases (64 MB). More phrases make it less selective, never wrong.
MOST_FILTER_BITS = 29
#: Two words joined by the rotation of the first keep the order of words in a phrase's id.
TURN = 23


@dataclass(frozen=True)
class Frequent:
    """What tasks know of the frequent phrases of one level: a filter of their ids and the top ids by rank."""

    bits: np.ndarray
    top: np.ndarray
    rank: np.ndarray

    def holds(self, ids: np.ndarray) -> np.ndarray:
        """Whether each id may be frequent; never False for one that is."""
        slot = ids & np.int64(len(self.bits) * 8 - 1)
        return (self.bits[slot >> 3] >> (slot & 7)) & 1 == 1

    def ranks(self, ids: np.ndarray) -> np.ndarray:
        """Rank of each id by frequency, from 0, or -1."""
        if not len(self.top):
            return np.full(len(ids), -1)
        place = np.minimum(np.searchsorted(self.top, ids), len(self.top) - 1)
        return np.where(self.top[place] == ids, self.rank[place], -1)


def describe_frequent(phrases: DataFrame) -> Frequent:
    """Filter and ranks of ``phrases`` (``id``, ``count``), both of bounded size."""
    number = max(1, phrases.count())
    size = min(MOST_FILTER_BITS, max(15, (32 * number).bit_length()))
    # Spark counts the bits of its bitmaps, and the bitmaps, from 1.
    slot = F.col("id").bitwiseAND(F.lit((1 << size) - 1)) + 1
    bits = np.zeros(1 << (size - 3), np.uint8)
    filled = phrases.groupBy(F.bitmap_bucket_number(slot).alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    step = 4096  # bytes of one of Spark's bitmaps
    for row in filled.collect():
        place = (row["bucket"] - 1) * step
        bits[place:place + step] = np.frombuffer(row["bits"], np.uint8)
    top = np.array([r["id"] for r in phrases.orderBy(F.desc("count"), "id").limit(RANKED).select("id").collect()], np.int64)
    order = np.argsort(top)
    return Frequent(bits, top[order], order)


def word_ids(words: Sequence[bytes], group: str) -> np.ndarray:
    """Ids of the words of a group, as signed 64-bit numbers; an empty word marks the end of a piece and has the id 0."""
    seed = xxhash.xxh32_intdigest(group.encode())
    return np.array([xxhash.xxh64_intdigest(word, seed) or 1 if word else 0 for word in words], np.uint64).view(np.int64)


def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bytes]]:
    """The texts of every group in blocks of about BLOCK_BYTES, cut where a piece ends."""
    for batch in batches:
        held: dict[str, list[bytes]] = {}
        texts = batch.column("text").cast(pa.large_binary())
        for row, group in enumerate(batch.column("group").to_pylist()):
            held.setdefault(group, []).append(texts[row].as_py())
            if len(held[group]) >= ROWS_AT_ONCE or len(held[group][-1]) >= BLOCK_BYTES:
                yield from _cut(group, held.pop(group))
        for group, texts_left in held.items():
            yield from _cut(group, texts_left)


def _cut(group: str, texts: list[bytes]) -> Iterator[tuple[str, bytes]]:
    whole, start = b"\n".join(texts).translate(PLAIN), 0
    while start < len(whole):
        end = whole.find(b"\n", start + BLOCK_BYTES)
        end = len(whole) if end < 0 else end
        yield group, whole[start:end]
        start = end + 1


def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, np.ndarray, list[bytes]]]:
    """Block by block (``group``, ``text``), the words in text order, as indexes into a list of different words.

    The end of a piece is an empty word.
    """
    for group, block in blocks(batches):
        split = pc.split_pattern(pa.array([block.replace(b"\n", b" \n ")], pa.large_binary()), b" ").flatten().dictionary_encode()
        words = split.dictionary.to_pylist()
        places = split.indices.to_numpy(zero_copy_only=False)
        if b"" in words:
            places = places[places != words.index(b"")]
        yield group, places, [b"" if word == b"\n" else word for word in words]


def add_up(ids: Sequence[np.ndarray], counts: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ids with their counts added up."""
    every, number = np.concatenate(ids), np.concatenate(counts)
    order = np.argsort(every)
    every, number = every[order], number[order]
    start = np.flatnonzero(np.r_[True, every[1:] != every[:-1]])[:len(every)]
    return every[start], np.add.reduceat(number, start) if len(start) else number


def count_ids(texts: DataFrame) -> DataFrame:
    """Occurrences of every word of ``texts``, by ``id`` alone: texts of rare words aren't worth moving."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple[np.ndarray, np.ndarray]] = []
        for group, places, words in tokens(batches):
            held.append((word_ids(words, group), np.bincount(places, minlength=len(words))))
            if sum(len(ids) for ids, _ in held) >= PAIRS_AT_ONCE:
                held = [add_up(*zip(*held))]
                if len(held[0][0]) >= PAIRS_AT_ONCE // 2:
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in held.pop()], names=["id", "count"])
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in add_up(*zip(*held))], names=["id", "count"])

    return texts.mapInArrow(count, "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))


def count_pairs(left: np.ndarray, right: np.ndarray, phrases: Frequent, words: Frequent) -> tuple[np.ndarray, ...]:
    """Distinct pairs of ``left`` and ``right`` ids with their counts.

    Pairs of ranked ids are dealt to tiles. A well-filled tile is one dense array of
    counts; the pairs of all other tiles, and those without ranks, are sorted.
    """
    rows, columns = phrases.ranks(left), words.ranks(right)
    ranked = (rows >= 0) & (columns >= 0)
    tile = np.where(ranked, rows // TILE * (RANKED // TILE) + columns // TILE, -1)
    filled = np.flatnonzero(np.bincount(tile[ranked], minlength=1) * SPARSE >= TILE * TILE)
    left_of, right_of = (np.empty(RANKED, np.int64) for _ in range(2))
    left_of[phrases.rank], right_of[words.rank] = phrases.top, words.top
    found = []
    for number in filled:
        inside = tile == number
        counts = np.bincount(rows[inside] % TILE * TILE + columns[inside] % TILE)
        cell = np.flatnonzero(counts)
        first, second = number // (RANKED // TILE) * TILE, number % (RANKED // TILE) * TILE
        found.append((left_of[first + cell // TILE], right_of[second + cell % TILE], counts[cell]))
    rest = ~np.isin(tile, filled)
    if rest.any():
        a, b = left[rest], right[rest]
        order = np.lexsort((b, a))
        a, b = a[order], b[order]
        start = np.flatnonzero(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])])
        found.append((a[start], b[start], np.diff(np.r_[start, len(a)])))
    return tuple(np.concatenate(part).astype(np.int64) for part in zip(*found)) if found else (np.empty(0, np.int64),) * 3


def joined(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Ids of phrases that go on with one more word."""
    return ((left << TURN) | ((left >> (64 - TURN)) & ((1 << TURN) - 1))) ^ right


def room_for(word: np.ndarray) -> np.ndarray:
    """How many words there are from each place to the end of its piece."""
    ends = np.flatnonzero(np.r_[word == 0, True])
    return ends[np.searchsorted(ends, np.arange(len(word)))] - np.arange(len(word))


def extend(texts: DataFrame, size: int, phrases: Frequent, words: Frequent) -> DataFrame:
    """Counts by ``id`` of phrases of ``size`` words whose first and last ``size - 1`` words may be frequent."""
    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for group, places, known in tokens(batches):
            word = word_ids(known, group)[places]
            room, ids = room_for(word), word
            for more in range(1, size - 1):
                ids = joined(ids[:-1], word[more:])
            alive = phrases.holds(ids) & (room[:len(ids)] >= size - 1)
            start = np.flatnonzero(alive[:-1] & alive[1:] & (room[:max(0, len(ids) - 1)] >= size))
            yield ids[start], word[start + size - 1]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def counted() -> pa.RecordBatch:
            left, right, number = count_pairs(*(np.concatenate(side) for side in zip(*held)), phrases, words)
            return pa.RecordBatch.from_arrays([pa.array(joined(left, right)), pa.array(number)], names=["id", "count"])

        held: list[tuple[np.ndarray, np.ndarray]] = []
        for found in pairs(batches):
            held.append(found)
            if sum(len(left) for left, _ in held) >= PAIRS_AT_ONCE:
                yield counted()
                held = []
        if held:
            yield counted()

    return texts.mapInArrow(count, "id long, count long").groupBy("id").agg(F.sum("count").alias("count"))


def name_phrases(texts: DataFrame, levels: Sequence[Frequent]) -> DataFrame:
    """Occurrences of the phrases that may be frequent, by their text: ``group``, ``phrase``, ``words``, ``count``.

    ``levels`` has the frequent phrases of one word, of two and so on. A phrase of no words counts
    all words of its group.
    """
    def counted(seen: dict[tuple[str, int, int], int], names: dict[tuple[str, int, int], bytes]) -> pa.RecordBatch:
        groups, sizes, _ = zip(*seen)
        return pa.RecordBatch.from_arrays(
            [pa.array(groups), pa.array([names[key].decode() for key in seen]), pa.array(sizes), pa.array(list(seen.values()))],
            names=["group", "phrase", "words", "count"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[tuple[str, int, int], int] = {}
        names: dict[tuple[str, int, int], bytes] = {}
        for group, places, known in tokens(batches):
            word = word_ids(known, group)[places]
            room, ids = room_for(word), word
            seen[group, 0, 0] = seen.get((group, 0, 0), 0) + int((word != 0).sum())
            names[group, 0, 0] = b""
            for size, frequent in enumerate(levels, 1):
                if size > 1:
                    ids = joined(ids[:-1], word[size - 1:])
                start = np.flatnonzero(frequent.holds(ids) & (room[:len(ids)] >= size))
                found, first, number = np.unique(ids[start], return_index=True, return_counts=True)
                for phrase, place, n in zip(found.tolist(), start[first].tolist(), number.tolist()):
                    key = group, size, phrase
                    if key not in names:
                        names[key] = b" ".join(known[i] for i in places[place:place + size])
                    seen[key] = seen.get(key, 0) + n
                if len(seen) >= NAMES_AT_ONCE:
                    yield counted(seen, names)
                    seen, names = {}, {}
        if seen:
            yield counted(seen, names)

    named = texts.mapInArrow(count, "group string, phrase string, words long, count long")
    return named.groupBy("group", "phrase", "words").agg(F.sum("count").alias("count"))


def frequent_phrases(texts: DataFrame, max_words: int, min_count: int) -> tuple[DataFrame, DataFrame]:
    """Phrases of 1 to ``max_words`` words that occur ``min_count`` times, and the number of words of each group.

    ``texts`` has ``group`` and ``text``. The phrases have ``group``, ``phrase`` (its words joined by
    blanks), ``words`` (their number) and ``count``. Until the last step phrases are ids
    alone, so that the many rare ones cost little to count.
    """
    often = F.col("count") >= min_count
    levels = [describe_frequent(cut_lineage(count_ids(texts).where(often & (F.col("id") != 0))))]
    for size in range(2, max_words + 1):
        levels.append(describe_frequent(cut_lineage(extend(texts, size, levels[-1], levels[0]).where(often))))
    named = cut_lineage(name_phrases(texts, levels).where(often | (F.col("words") == 0)))
    return named.where(F.col("words") > 0), named.where(F.col("words") == 0).select("group", F.col("count").alias("n"))


def _parts(cut: Column) -> tuple[Column, Column]:
    """The words of ``phrase`` before and after the first ``cut`` ones."""
    words = F.split("phrase", " ")
    return F.concat_ws(" ", F.slice(words, F.lit(1), cut)), F.concat_ws(" ", F.slice(words, cut + 1, F.size(words)))


def best_of_groups(scored: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of every group with their ``rank``.

    A group may hold most phrases, so it is dealt to several tasks, and only the first ``top``
    of each task's share are ranked together.
    """
    order = [F.desc("best.score"), F.desc("a"), F.col("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(RANKING_TASKS))
    for part in (["group", share], ["group"]):
        place = F.row_number().over(Window.partitionBy(*part).orderBy(*order))
        scored = scored.withColumn("rank", place).where(F.col("rank") <= top)
    return scored


def find_collocations(documents: DataFrame, text_column: str = "text", group_column: str = "lang",
                      max_words: int = 5, min_count: int = 100, top: int = 2000, no_group: str = "und") -> DataFrame:
    """The ``top`` phrases of every group whose words stand together more often than chance would bring them.

    A-Z are lower-cased. Punctuation and line ends cut a text into pieces, blanks and tabs a
    piece into words. Candidates are phrases of 2 to ``max_words`` words that occur at least
    ``min_count`` times, overlaps included. Cut into two parts that occur ``l`` and ``r`` times
    among ``n`` words, a phrase that occurs ``a`` times scores ``floor(1000 * a * n / (l * r))``; its
    lowest-scoring cut counts, of equal ones the first. A phrase that always occurs within one
    longer candidate is left out.

    Returns ``group_column``, ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``. Equal scores are
    ordered by ``a``, then by the phrase. A null text counts as empty and a null group as ``no_group``.
    Repeated rows count again. Texts of any length are read whole.
    """
    texts = documents.select(
        F.coalesce(F.col(group_column), F.lit(no_group)).alias("group"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    phrases, totals = frequent_phrases(texts, max_words, min_count)
    candidates = phrases.where(F.col("words") > 1)

    # A longer phrase that is as frequent implies one with a single word more that is, too.
    inside = candidates.where(F.col("words") > 2).select("group", F.explode(F.array(
        _parts(F.col("words") - 1)[0], _parts(F.lit(1))[1])).alias("phrase"), "count")
    longest = inside.groupBy("group", "phrase").agg(F.max("count").alias("longer"))
    kept = candidates.join(longest, ["group", "phrase"], "left").where(F.coalesce(F.col("longer") < F.col("count"), F.lit(True)))

    before, after = _parts(F.col("cut"))
    cuts = kept.select("group", "phrase", F.col("count").alias("a"), F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("cut")).select(
        "*", before.alias("before"), after.alias("after"))
    counts = broadcast_if_small(phrases)
    exact = "decimal(19,0)"  # a product of two such numbers is exact
    score = F.expr(f"(cast(1000 * n as {exact}) * cast(a as {exact})) div (cast(l as {exact}) * cast(r as {exact}))")
    scored = (
        cuts.join(counts.select("group", F.col("phrase").alias("before"), F.col("count").alias("l")), ["group", "before"])
        .join(counts.select("group", F.col("phrase").alias("after"), F.col("count").alias("r")), ["group", "after"])
        .join(broadcast_if_small(totals), "group")
        .withColumn("score", score)
        .groupBy("group", "phrase", "a", "n").agg(F.min(F.struct("score", "cut", "l", "r")).alias("best")))
    return best_of_groups(scored, top).select(
        F.col("group").alias(group_column), F.col("rank").cast("long").alias("rank"), "phrase", "a", "best.l", "best.r", "n", "best.score")

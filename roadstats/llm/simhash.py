"""Near-duplicate documents by SimHash fingerprints, found with Golay-code keys."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from roadstats.llm.components import connected_components
from roadstats.llm.shared import BROADCAST_VALUES, broadcast_if_small, cut_lineage

SEED = 42
#: Shingle hashes are counted this many at a time.
HASHES_AT_ONCE = 1 << 16

#: The binary Golay code of length 23: x^11 + x^9 + x^7 + x^6 + x^5 + x + 1.
GENERATOR = 0b101011100011
CODE_LENGTH, CHECK_BITS = 23, 11
#: Bits of the fingerprint's three segments, lowest first.
SEGMENTS = (23, 23, 18)
#: More fingerprints than this under one key aren't compared in pairs.
CROWD = 100


def simhash(text: str | None, shingle_words: int) -> int:
    """64-bit SimHash of a text's word shingles, A-Z lower-cased, repeats included.

    Fewer words than a shingle make one shingle; no words give zero.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle_words + 1)
    set_bits = np.zeros(64, np.int64)
    for start in range(0, n, HASHES_AT_ONCE):
        end = min(n, start + HASHES_AT_ONCE)
        shifted = [words[start + i:end + i] for i in range(shingle_words)] if len(words) >= shingle_words else [[b" ".join(words)]]
        hashes = np.fromiter((xxh64_intdigest(b" ".join(s), SEED) for s in zip(*shifted)), np.uint64, end - start)
        bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        set_bits += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(set_bits * 2 > n, bitorder="little").view("<u8")[0])


@cache
def _golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Remainders of the upper twelve bits, and per syndrome the errors of weight up to 4 and how many there are."""
    def remainder(word: int) -> int:
        for bit in range(CODE_LENGTH - 1, CHECK_BITS - 1, -1):
            if word >> bit & 1:
                word ^= GENERATOR << (bit - CHECK_BITS)
        return word

    upper = np.array([remainder(top << CHECK_BITS) for top in range(1 << 12)], np.int64)
    errors = np.zeros((1 << CHECK_BITS, 6), np.int64)
    count = np.zeros(1 << CHECK_BITS, np.int64)
    for weight in range(5):
        for places in combinations(range(CODE_LENGTH), weight):
            error = sum(1 << p for p in places)
            syndrome = remainder(error)
            errors[syndrome, count[syndrome]] = error
            count[syndrome] += 1
    return upper, errors, count


def nearby_codewords(segments: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indices of the codewords within 4 bits of each segment, nearest first, and how many are used (1 or 6).

    The code is perfect: each word has exactly one codeword within 3 bits. So for
    two words that differ in at most one bit, the nearest codeword of one is always
    within 4 bits of the other.
    """
    upper, errors, count = _golay_tables()
    syndrome = upper[segments >> CHECK_BITS] ^ (segments & ((1 << CHECK_BITS) - 1))
    return (segments[:, None] ^ errors[syndrome]) >> CHECK_BITS, count[syndrome]


def golay_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Keys under which each fingerprint is stored (3) and those under which it looks for others (3 to 18).

    Two errors in three segments leave, by the pigeonhole principle, a segment
    without errors whose next segment (in a circle) has at most one. A key joins
    the one segment's bits with a codeword index near the other.
    """
    bits = fingerprints.astype(np.int64).view(np.uint64)
    starts = np.cumsum((0, *SEGMENTS))
    segments = [((bits >> np.uint64(start)) & np.uint64((1 << width) - 1)).astype(np.int64)
                for start, width in zip(starts, SEGMENTS)]
    stored, looked_up = [], []
    for i in range(3):
        codewords, used = nearby_codewords(segments[(i + 1) % 3])
        keys = (np.int64(i) << 40) | (segments[i][:, None] << 12) | codewords
        stored.append(keys[:, 0])
        looked_up.append((keys, used))
    probes = [np.concatenate([keys[row, :used[row]] for keys, used in looked_up]) for row in range(len(bits))]
    return np.stack(stored, axis=1), probes


def fingerprint_column(text_column: str, shingle_words: int):
    @F.arrow_udf("long")
    def fingerprint(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            values = np.array([simhash(t.as_py(), shingle_words) for t in batch], np.uint64)
            yield pa.array(values.view(np.int64))

    return fingerprint(F.col(text_column))


def _keys(fingerprints: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for batch in fingerprints:
        stored, probes = golay_keys(batch.to_numpy(zero_copy_only=False))
        yield pa.StructArray.from_arrays(
            [pa.array(list(stored), pa.list_(pa.int64())), pa.array(probes, pa.list_(pa.int64()))], ["stored", "probes"])


def _meeting_points(fingerprint: Column, max_bits: int) -> Column:
    """Values that two fingerprints share exactly if they differ in at most ``max_bits`` (1 or 2) bits.

    Two bits apart, they meet halfway, at a value one bit from both. One bit apart, they
    are equal once that bit is cleared in both.
    """
    def bit(i: Column) -> Column:
        return F.call_function("shiftleft", F.lit(1).cast("long"), i)

    if max_bits == 1:
        return F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.struct(
            i.alias("place"), fingerprint.bitwiseAND(F.bitwise_not(bit(i))).alias("value")))
    return F.transform(F.sequence(F.lit(-1), F.lit(63)), lambda i: F.struct(
        F.lit(-1).alias("place"), F.when(i < 0, fingerprint).otherwise(fingerprint.bitwiseXOR(bit(i))).alias("value")))


def near_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``a`` < ``b`` of distinct ``fingerprint`` values that differ in at most ``max_bits`` (up to 2) bits.

    All such pairs are connected by the links returned, directly or through others.
    Fingerprints under a key with up to ``CROWD`` others are compared in pairs. A larger
    crowd, as thousands of near copies make, isn't: each of its members is linked to the
    smallest fingerprint at each of its meeting points, which takes a fixed number of rows.
    """
    if not 0 <= max_bits <= 2:
        raise ValueError("the keys find fingerprints that differ in at most 2 bits")
    if max_bits == 0:
        return fingerprints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    keyed = cut_lineage(fingerprints.select("fingerprint", F.arrow_udf(_keys, "struct<stored:array<bigint>,probes:array<bigint>>")("fingerprint").alias("keys")))
    stored = keyed.select(F.col("fingerprint").alias("a"), F.explode("keys.stored").alias("key"))
    probes = keyed.select(F.col("fingerprint").alias("b"), F.explode("keys.probes").alias("key"))
    crowded = broadcast_if_small(cut_lineage(stored.groupBy("key").count().where(F.col("count") > CROWD).select("key")))

    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).between(1, max_bits)
    found = stored.join(crowded, "key", "left_anti").join(probes, "key").where(near).select("a", "b")
    crowd = probes.join(crowded, "key", "left_semi").select(F.col("b").alias("fingerprint")).distinct()
    points = crowd.select("fingerprint", F.explode(_meeting_points(F.col("fingerprint"), max_bits)).alias("point"))
    smallest = points.groupBy("point").agg(F.min("fingerprint").alias("a"), F.count("*").alias("members")).where("members > 1")
    met = points.join(smallest, "point").select("a", F.col("fingerprint").alias("b")).where("a != b")
    return found.union(met).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicate_groups(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Group documents whose SimHash fingerprints are linked by chains of small differences.

    Returns one row per document: its id, its ``fingerprint`` (a long) and
    ``component_id``, the smallest id in its group.

    Only distinct fingerprints are compared, so copies never meet in pairs. Each
    gets a few keys from the Golay code (see ``golay_keys``); a join on them
    proposes pairs, the bit distance settles each, and the links' connected
    components are the groups (``near_links`` says how very large groups are linked). Null and empty texts have the fingerprint zero and
    are linked like any other. A group whose ids are all null has a null
    ``component_id``.
    """
    marked = cut_lineage(documents.select(
        F.col(id_column).alias("id"), fingerprint_column(text_column, shingle_words).alias("fingerprint")))
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(F.min("id").alias("smallest")))
    components = broadcast_if_small(connected_components(near_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint"))
    rooted = distinct.join(components, "fingerprint", "left").select(
        "fingerprint", "smallest", F.coalesce("root", "fingerprint").alias("root"))
    smallest = rooted.groupBy("root").agg(F.min("smallest").alias("component_id"))
    groups = broadcast_if_small(cut_lineage(rooted.join(smallest, "root").select("fingerprint", "component_id")))
    return marked.join(groups, "fingerprint").select(F.col("id").alias(id_column), "fingerprint", "component_id")


def drop_near_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """One row of each group of near duplicates, with all columns of ``documents``.

    It is the one with the smallest id; rows without an id come last. Rows that share an
    id are told apart by their texts, and of repeated rows one stays.
    """
    key = F.struct(F.col(id_column).isNull().alias("no_id"), F.col(id_column).alias("id"), F.xxhash64(text_column).alias("text"))
    groups = cut_lineage(near_duplicate_groups(
        documents.select(key.alias("near_key"), F.col(text_column).alias("text")), "near_key", "text", shingle_words, max_bits))
    dropped = groups.where(F.col("near_key") != F.col("component_id")).select("near_key").distinct()
    repeated = broadcast_if_small(cut_lineage(
        groups.where(F.col("near_key") == F.col("component_id")).groupBy("near_key").count().where("count > 1").select("near_key")),
        max_values=BROADCAST_VALUES // 3)
    # Each key holds three values.
    excluded = broadcast_if_small(cut_lineage(dropped.union(repeated)), max_values=BROADCAST_VALUES // 3)
    keyed = documents.select(F.struct(*documents.columns).alias("row"), key.alias("near_key"))
    single = keyed.join(excluded, "near_key", "left_anti")
    one_of_repeated = keyed.join(repeated, "near_key", "left_semi").dropDuplicates(["near_key"])
    return single.unionByName(one_of_repeated).select("row.*")

"""Exact duplicate groups through an extendible-hash index kept in shared files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadstats.llm.shared import broadcast_if_small, cut_lineage, lower_ascii

#: The directory looks at up to this many leading bits of a hash.
DIRECTORY_BITS = 20
#: log2 of the most bits in the filter of repeated hashes (4 MB).
MOST_FILTER_BITS = 25


def bucket_directory(entries: DataFrame, bucket_entries: int) -> DataFrame:
    """Directory of an extendible-hash index over the ``hash`` column of ``entries``.

    One row per used directory cell (``cell``, the leading bits of a hash) with
    the ``bucket`` that holds it. An overfull bucket is split by looking at one
    bit more, which doubles the directory; a bucket is therefore the shortest
    hash prefix with at most ``bucket_entries`` entries. All depths are counted
    in one aggregation instead of one job for each doubling. What is joined to
    the cells again are the overfull prefixes alone: fewer than ``DIRECTORY_BITS``
    for each ``bucket_entries`` entries.
    """
    cells = cut_lineage(entries.groupBy(
        F.shiftrightunsigned("hash", 64 - DIRECTORY_BITS).alias("cell")).agg(F.count("*").alias("entries")))
    depths = F.explode(F.sequence(F.lit(0), F.lit(DIRECTORY_BITS - 1))).alias("depth")
    prefix = F.expr(f"shiftright(cell, {DIRECTORY_BITS} - depth)")
    prefixes = cells.select("cell", "entries", depths).withColumn("prefix", prefix)
    overfull = broadcast_if_small(cut_lineage(
        prefixes.groupBy("depth", "prefix").agg(F.sum("entries").alias("held"))
        .where(F.col("held") > bucket_entries).select("depth", "prefix")))
    split = prefixes.join(overfull, ["depth", "prefix"]).groupBy("cell").agg((F.max("depth") + 1).alias("depth"))
    return cells.join(split, "cell", "left").withColumn("depth", F.coalesce("depth", F.lit(0))).select(
        "cell", F.struct("depth", prefix.alias("prefix")).alias("bucket"))


def may_hold(hashes: DataFrame, value: Column) -> Column:
    """Whether ``value`` may be one of ``hashes``: always true for those, and rarely for others.

    The hashes are set as bits of one array of at most 2^MOST_FILTER_BITS bits, which every task
    gets. With too many hashes for it, more values pass, and none is missed.
    """
    bits = min(MOST_FILTER_BITS, max(12, (16 * hashes.count()).bit_length()))

    def slot(column: Column) -> Column:
        return column.bitwiseAND(F.lit((1 << bits) - 1))

    words = hashes.select(
        F.shiftright(slot(F.col("hash")), 6).alias("place"), F.expr("shiftleft(1L, cast(hash & 63 as int))").alias("word"))
    every = words.sparkSession.range(1 << (bits - 6)).select(F.col("id").alias("place"), F.lit(0).cast("long").alias("word"))
    filled = words.union(every).groupBy("place").agg(F.bit_or("word").alias("word"))
    array = cut_lineage(filled.agg(F.transform(F.array_sort(F.collect_list(F.struct("place", "word"))), lambda w: w["word"]).alias("words")))
    word = F.get(array.scalar(), F.shiftright(slot(value), 6).cast("int"))
    return F.getbit(word, value.bitwiseAND(F.lit(63)).cast("int")) == 1


def exact_duplicates(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                     bucket_entries: int = 100_000) -> DataFrame:
    """Group documents whose whole texts are equal after lower-casing A-Z.

    Returns one row per document: its id, ``keep_id`` (the largest id of its
    group), ``group_size``, ``kept``, ``text_sha256`` of the normalised text, and
    ``chain``, the text's place among different texts that share its hash.

    The index has one entry per hash, however many copies share it, so a text
    that fills a third of the corpus is still one entry. Entries are dealt to
    buckets by their hash's leading bits and written in bucket order to the
    shared checkpoint folder, where each task owns a range of buckets. Only
    hashes with several rows are looked at again: their texts are compared
    byte by byte by grouping, and the owner of their bucket chains different texts under one hash.

    A null text counts as empty. A repeated row is a further copy; when it holds
    the largest id, every row with that id is kept. A document without an id
    belongs to its group but is never the one that stays, unless no document of
    the group has an id: then ``keep_id`` is null and all of them are kept.
    """
    normal = lower_ascii(F.coalesce(F.col(text_column), F.lit("")))
    texts = documents.select(F.col(id_column).alias("id"), normal.alias("normal")).withColumn(
        "hash", F.xxhash64("normal"))
    rows = cut_lineage(texts.select("id", "hash", F.sha2("normal", 256).alias("sha256")))

    entries = rows.groupBy("hash").agg(F.count("*").alias("rows"))
    directory = broadcast_if_small(cut_lineage(bucket_directory(entries, bucket_entries)))
    cell = F.shiftrightunsigned("hash", 64 - DIRECTORY_BITS)
    index = cut_lineage(
        entries.withColumn("cell", cell).join(directory, "cell").drop("cell")
        .repartitionByRange("bucket", "hash").sortWithinPartitions("bucket", "hash"))

    # Equal texts meet within each task first, so one that fills a third of the rows leaves a task once.
    repeated = index.where("rows > 1").select("hash")
    compared = cut_lineage(
        texts.where(may_hold(repeated, F.col("hash"))).groupBy("hash", "normal")
        .agg(F.count("*").alias("group_size"), F.max("id").alias("keep_id"))
        .select("hash", F.sha2("normal", 256).alias("sha256"), "group_size", "keep_id"))
    # Each task owns a range of buckets and chains the different texts of a hash there.
    owned = (compared.withColumn("cell", cell).join(directory, "cell").drop("cell").repartitionByRange("bucket", "hash"))
    in_chain = F.row_number().over(Window.partitionBy("bucket", "hash").orderBy("sha256"))
    groups = broadcast_if_small(cut_lineage(
        owned.select("hash", "sha256", "group_size", "keep_id", in_chain.alias("chain")).where("group_size > 1 or chain > 1")))

    found = rows.join(groups, ["hash", "sha256"], "left")
    alone = F.col("group_size").isNull()
    keep_id = F.when(alone, F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(id_column),
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.col("id").eqNullSafe(keep_id).alias("kept"),
        F.col("sha256").alias("text_sha256"),
        F.coalesce("chain", F.lit(1)).alias("chain"),
    )

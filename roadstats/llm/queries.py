"""The corpus operators applied to the tables of a folder, each with its full result."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from roadstats.llm.decontamination import find_benchmark_passages
from roadstats.llm.exact_dedup import exact_duplicates
from roadstats.llm.html_extraction import extract_main_text
from roadstats.llm.line_dedup import remove_boilerplate
from roadstats.llm.mixing import mix_sources
from roadstats.llm.personal_data import KINDS, find_personal_data, fit_personal_data_model
from roadstats.llm.phrases import find_collocations
from roadstats.llm.quality import fit_quality_model, quality_score
from roadstats.llm.shared import broadcast_if_small, cut_lineage
from roadstats.llm.simhash import near_duplicate_groups
from roadstats.llm.substring_dedup import remove_repeated_passages
from roadstats.llm.token_counts import token_counts
from roadstats.llm.url_filters import filter_urls
from roadstats.llm.vector_codes import compress_vectors, fit_codebooks

#: Hosts and paths whose verdict is settled, whatever the labels say.
URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def _table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/{name}.parquet")


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, how many of its words repeat ten consecutive words of a benchmark item, and of which items."""
    found = find_benchmark_passages(
        _table(spark, sf_dir, "documents").select("doc_id", "text"), _table(spark, sf_dir, "benchmark"))
    n_hit = F.aggregate("contamination.hits", F.lit(0).cast("long"), lambda n, hit: n + hit["end"] - hit["start"])
    items = F.col("contamination.item_ids")
    return found.select(
        "doc_id", F.col("contamination.n_words").alias("n_words"), n_hit.alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (n_hit > 0).alias("contaminated"))


def simhash_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = near_duplicate_groups(_table(spark, sf_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Main text of every page."""
    return extract_main_text(_table(spark, sf_dir, "pages")).select(
        "page_id", "url", F.col("main_text").alias("text"), F.length("main_text").cast("long").alias("n_chars"))


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document, the words left after removing passages of 35 words or more that occur more than once."""
    cut = remove_repeated_passages(_table(spark, sf_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "passages.n_words", "passages.n_removed", F.sha2("passages.kept_text", 256).alias("kept_sha256"))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document's label is kept for testing: a third of them, by checksum of the id."""
    return F.crc32(F.col(doc_id).cast("string")) % 3 == 1


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels that aren't held out."""
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = _table(spark, sf_dir, "labels").where(~held_out()).select("doc_id", "quality")
    score = quality_score(F.col("text"), fit_quality_model(documents, labels))
    return documents.select("doc_id", held_out().alias("held_out"), score.alias("score")).withColumn(
        "predicted", (F.col("score") >= 0.5).cast("int"))


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts(_table(spark, sf_dir, "documents").select("doc_id", "text")).select("doc_id", "tokens.*")


def exact_duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """For every document, the one that stays of all with the same text."""
    return exact_duplicates(_table(spark, sf_dir, "documents"))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Whether to allow each page's URL, with rules mined from the quality of the documents that the URLs lead to."""
    pages = _table(spark, sf_dir, "pages").select("page_id", "url")
    labels = _table(spark, sf_dir, "labels").select("doc_id", (F.col("quality") == 0).alias("block"))
    document = F.regexp_extract("url", r"://[^/?#]*/[^?#]*?(\d+)", 1)
    labelled = pages.withColumn("doc_id", document.try_cast("long")).join(labels, "doc_id")
    return filter_urls(pages, labelled, URL_RULES).select("page_id", "url_filter.host", "url_filter.path", "url_filter.rule", "url_filter.verdict")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document go into the mix of sources."""
    return mix_sources(_table(spark, sf_dir, "documents"))


def boilerplate_free_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document without the lines that many sources share."""
    return remove_boilerplate(_table(spark, sf_dir, "documents")).select("doc_id", "source", "text", "line_dedup.*")


def vector_codes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every vector as four codebook indexes, with its squared error and that of all vectors of its label."""
    vectors = _table(spark, sf_dir, "embeddings")
    books = fit_codebooks(vectors)
    entries = "" if books is None else ",".join(map(str, books.entries.ravel().tolist()))
    code = F.lower(F.array_join(F.transform("vector_code.codes", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    coded = cut_lineage(compress_vectors(vectors, books).select(
        "vec_id", code.alias("code"), F.col("vector_code.error").alias("error"), F.struct("label").alias("label")))
    # A struct around the label makes nulls meet in the join.
    by_label = broadcast_if_small(coded.groupBy("label").agg(F.sum("error").alias("label_error")))
    return coded.join(by_label, "label").select(
        "vec_id", "code", "error", "label_error", F.lit(hashlib.sha256(entries.encode()).hexdigest()).alias("codebooks_sha256"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The personal data of every document: proven spans by kind, their digest, and all spans."""
    documents = _table(spark, sf_dir, "documents").select("doc_id", "text")
    found = find_personal_data(documents, fit_personal_data_model(documents)).select("doc_id", "personal_data")
    proven = F.filter("personal_data", lambda span: span["probability"] == 1)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    kinds = F.transform(proven, lambda span: span["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(proven), 256).alias("base_sha256"), listed(F.col("personal_data")).alias("spans"))


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The phrases of each language whose words belong together most."""
    return find_collocations(_table(spark, sf_dir, "documents"))

"""URL filtering with given rules and with association rules mined from labelled URLs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstats.functions import subsets
from roadstats.llm.shared import broadcast_if_small, cut_lineage, lower_ascii

#: Stands for the label beside a combination of URL tokens; no URL token holds a blank.
BLOCK_ITEM = "to block"
#: Joins the tokens of a combination; no URL token holds it.
JOINT = "/"


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased."""
    return F.coalesce(lower_ascii(F.regexp_extract(url, r"://([^/?#]*)", 1)), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"://[^/?#]*([^?#]*)", 1), F.lit(""))


def url_tokens(host: Column, path: Column) -> Column:
    """Distinct lower-case name parts of a host and its path; numbers name single pages and are left out."""
    parts = F.split(lower_ascii(F.concat_ws("/", host, path)), r"[^\p{L}\p{N}]+")
    return F.array_sort(F.array_distinct(F.filter(parts, lambda part: ~part.rlike(r"^\d*$"))))


def given_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]]) -> Column:
    """The longest of the (host, path, verdict) ``rules`` that fits, as a struct of ``rule`` and ``verdict``, or null.

    A rule fits its host and all subdomains when the URL's path starts with the
    rule's path. Of two rules for the same host and path, the first counts.
    """
    by_length = sorted(rules, key=lambda rule: -len(rule[0] + rule[1]))
    fits = [
        F.when(((host == name) | host.endswith(f".{name}")) & path.startswith(start),
               F.struct(F.lit(name + start).alias("rule"), F.lit(verdict).alias("verdict")))
        for name, start, verdict in by_length
    ]
    return F.coalesce(*fits, F.lit(None).cast("struct<rule:string,verdict:string>"))


def token_items(labelled: DataFrame, min_urls: int) -> DataFrame:
    """The tokens that a rule can hold, each with the ``item`` that stands for it in mining.

    A token in fewer than ``min_urls`` URLs to block is in no rule. Tokens that occur in the
    same labelled URLs, as the words of a path that many URLs share, are in rules of the same
    support and confidence, so one item stands for all of them and a URL has fewer combinations.
    """
    sets = labelled.groupBy("tokens").agg(F.count_if("block").alias("blocked"))
    seen = sets.select(F.explode("tokens").alias("token"), "blocked", F.xxhash64("tokens").alias("a"),
                       F.xxhash64(F.reverse("tokens"), F.lit(1)).alias("b"))
    # Tokens with equal sums of hashes occur in the same token sets.
    places = cut_lineage(seen.groupBy("token").agg(
        F.sum("blocked").alias("blocked"), F.bit_xor("a").alias("a"), F.bit_xor("b").alias("b"))
        .where(F.col("blocked") >= min_urls))
    items = places.groupBy("a", "b").agg(F.min("token").alias("item"))
    return places.join(items, ["a", "b"]).select("token", "item")


def mine_block_rules(labelled: DataFrame, items: DataFrame, min_urls: int, min_confidence: float, rule_tokens: int) -> DataFrame:
    """Item combinations that mark URLs to block: ``items``, ``support``, ``confidence`` and ``posting``.

    ``labelled`` has ``tokens`` and a boolean ``block``, and ``items`` comes from
    ``token_items``. A rule holds at most ``rule_tokens`` items, taken from anywhere in a URL.
    Each combination of a labelled URL is a basket of its own, with the label beside it, so the
    work grows with a power of a URL's length and never doubles with every token. FP-growth
    finds the combinations that go with the label: ``min_urls`` URLs hold them and are to be
    blocked, however many are labelled, and that is ``min_confidence`` of all URLs that hold
    them. ``posting`` is the rule's rarest item, under which an inverted index lists it.
    """
    marked = F.when(F.col("block"), F.array(F.lit(BLOCK_ITEM))).otherwise(F.array().cast("array<string>"))
    sets = broadcast_if_small(cut_lineage(items_of(labelled.select("tokens").distinct(), items)), "tokens")
    combinations = labelled.join(sets, "tokens").select("block", F.explode(subsets("items", rule_tokens)).alias("chosen"))
    baskets = cut_lineage(combinations.where(F.size("chosen") > 0).select(
        F.concat(F.array(F.array_join("chosen", JOINT)), marked).alias("items")))
    # FP-growth rounds the number of baskets up, so half a URL less is safe from rounding errors.
    support = (min_urls - 0.5) / max(1, baskets.count())
    model = FPGrowth(itemsCol="items", minSupport=min(1.0, support), minConfidence=min_confidence).fit(
        baskets if support <= 1 else baskets.limit(0))
    rules = (model.associationRules.where(F.col("consequent") == F.array(F.lit(BLOCK_ITEM)))
             .select(F.split(F.col("antecedent")[0], JOINT).alias("items"), "support", "confidence"))
    single = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), "freq")
    return (rules.select("*", F.explode("items").alias("item")).join(single, "item")
            .groupBy("items", "support", "confidence").agg(F.min_by("item", F.struct("freq", "item")).alias("posting")))


def items_of(sets: DataFrame, items: DataFrame) -> DataFrame:
    """The distinct ``items`` of each of the token ``sets`` that has any."""
    return sets.select("tokens", F.explode("tokens").alias("token")).join(items, "token").groupBy("tokens").agg(
        F.array_sort(F.collect_set("item")).alias("items"))


def filter_urls(pages: DataFrame, labelled: DataFrame, rules: Sequence[tuple[str, str, str]],
                url_column: str = "url", min_urls: int = 20, min_confidence: float = 0.6, rule_tokens: int = 3) -> DataFrame:
    """Judge every URL: by the longest given rule that fits, else by mined association rules.

    ``labelled`` has a URL in ``url_column`` and a boolean ``block``; rows without
    either are ignored. Returns all columns of ``pages`` and a struct
    ``url_filter`` with ``host``, ``path``, ``rule`` (null without a given rule),
    ``verdict`` (``allow`` or ``block``) and ``block_confidence``, that of the
    strongest mined rule. Mined rules combine up to ``rule_tokens`` tokens; all tokens of a URL
    are read.

    URLs with the same tokens are judged once: the distinct token sets meet the
    rules through an inverted index, joined on each rule's rarest token, and a
    match needs all tokens of the rule. A null URL or one without ``://`` has an
    empty host and path, fits no given rule and is allowed. Without labels no
    rule is mined, and all other URLs are allowed.
    """
    host, path = host_of(F.col(url_column)), path_of(F.col(url_column))
    tokens = url_tokens(host, path)
    known = cut_lineage(labelled.where(F.col("block").isNotNull() & F.col(url_column).isNotNull()).select(
        tokens.alias("tokens"), "block"))
    items = broadcast_if_small(cut_lineage(token_items(known, min_urls)))
    mined = broadcast_if_small(cut_lineage(mine_block_rules(known, items, min_urls, min_confidence, rule_tokens)), "items")

    sets = items_of(pages.select(tokens.alias("tokens")).distinct(), items).withColumnRenamed("items", "url_items")
    matches = (sets.select("tokens", "url_items", F.explode("url_items").alias("posting")).join(mined, "posting")
               .where(F.size(F.array_except("items", "url_items")) == 0)
               .groupBy("tokens").agg(F.max("confidence").alias("block_confidence")))
    columns = [c for c in pages.columns if c != "url_filter"]
    judged = pages.select(*columns, tokens.alias("url_filter_tokens")).join(
        broadcast_if_small(cut_lineage(matches.select(
            F.col("tokens").alias("url_filter_tokens"), F.col("block_confidence").alias("url_filter_confidence"))), "url_filter_tokens"),
        "url_filter_tokens", "left")
    confidence = F.col("url_filter_confidence")
    given = given_rule(host, path, rules)
    mined_verdict = F.when(confidence.isNotNull(), "block").otherwise("allow")
    result = F.struct(
        host.alias("host"), path.alias("path"), given["rule"].alias("rule"),
        F.coalesce(given["verdict"], mined_verdict).alias("verdict"), confidence.alias("block_confidence"))
    return judged.select(*columns, result.alias("url_filter"))

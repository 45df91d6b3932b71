"""Corpus operators on small made-up rows: nulls, repeats, empty tables, clashing columns and planted cases."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadstats.llm.components import connected_components
from roadstats.llm.decontamination import find_benchmark_passages
from roadstats.llm.exact_dedup import bucket_directory, exact_duplicates, may_hold
from roadstats.llm.html_extraction import extract_main_text, main_text
from roadstats.llm.line_dedup import remove_boilerplate
from roadstats.llm.mixing import mix_sources, take_copies
from roadstats.llm.quality import fit_quality_model, quality_score
from roadstats.llm.shared import broadcast_if_small
from roadstats.llm.simhash import drop_near_duplicates, near_duplicate_groups, near_links
from roadstats.llm.substring_dedup import remove_repeated_passages
from roadstats.llm.token_counts import count_tokens, token_counts
from roadstats.llm.url_filters import filter_urls
from tests.llm import brute_force

DOCUMENTS = "doc_id bigint, text string, source string"
#: Made-up rows: a repeated row, rows without an id, text or source, and blank texts.
ODD = [
    (1, "One two", "a"), (2, "one TWO", "a"), (2, "one TWO", "a"), (None, "one two", None),
    (3, None, "b"), (4, "", None), (5, " \n\t ", "b"), (None, None, None), (6, "É one", "c"),
]
#: Column names that the operators use for their own results or on the way to them.
CLASHING = ["hash", "document", "key", "bucket", "kmer", "word", "value", "line", "place", "spans", "copy", "n", "id", "normal",
            "contamination", "passages", "tokens", "line_dedup", "main_text", "url_filter", "url_tokens", "block_confidence",
            "size", "part", "fingerprint", "label", "host", "template"]


def documents(spark, rows=ODD):
    return spark.createDataFrame(rows, DOCUMENTS)


def operators(spark):
    items = spark.createDataFrame([("i1", "two"), (None, "one two"), ("i3", None), ("i4", "...")], "item_id string, text string")
    labelled = spark.createDataFrame([("http://a.b/c", True)], "url string, block boolean")
    return {
        "contamination": lambda d: find_benchmark_passages(d, items),
        "near duplicates": near_duplicate_groups,
        "dropped near duplicates": drop_near_duplicates,
        "main text": lambda d: extract_main_text(d, "source", "text"),
        "repeated passages": remove_repeated_passages,
        "tokens": token_counts,
        "exact duplicates": exact_duplicates,
        "URLs": lambda d: filter_urls(d.withColumnRenamed("text", "url"), labelled, [("b", "/", "allow")]),
        "mix": mix_sources,
        "copies": lambda d: take_copies(d, mix_sources(d)),
        "boilerplate": remove_boilerplate,
    }


@pytest.mark.parametrize("name", ["contamination", "near duplicates", "dropped near duplicates", "main text", "repeated passages",
                                  "tokens", "exact duplicates", "URLs", "mix", "copies", "boilerplate"])
def test_odd_rows_empty_tables_and_clashing_columns(spark, name):
    run = operators(spark)[name]
    plain = run(documents(spark))
    assert run(documents(spark, [])).count() == 0
    if name not in ("dropped near duplicates", "copies"):
        assert plain.count() == len(ODD)
    crowded = run(documents(spark).select("*", *(F.lit("kept").alias(c) for c in CLASHING)))
    same = [c for c in plain.columns]
    assert Counter(map(repr, crowded.select(*same).collect())) == Counter(map(repr, plain.collect()))


def test_exact_duplicates_of_odd_rows(spark):
    found = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_duplicates(documents(spark)).collect())
    assert found == Counter([
        (1, 2, 4, False), (2, 2, 4, True), (2, 2, 4, True), (None, 2, 4, False),
        (3, 4, 3, False), (4, 4, 3, True), (None, 4, 3, False), (5, 5, 1, True), (6, 6, 1, True)])


def test_overfull_buckets_are_split(spark):
    entries = spark.range(3000).select(F.xxhash64("id").alias("hash"))
    cells = bucket_directory(entries, 100)
    sizes = entries.withColumn("cell", F.shiftrightunsigned("hash", 44)).join(cells, "cell").groupBy("bucket").count().collect()
    assert sum(r["count"] for r in sizes) == 3000 and max(r["count"] for r in sizes) <= 100


@pytest.mark.parametrize("max_bits", [1, 2])
def test_a_crowd_of_fingerprints_is_linked_like_pairs(spark, max_bits):
    chance, center, values = random.Random(3), 0x0123456789ABCDEF, set()
    while len(values) < 900:
        value = center if chance.random() < 0.7 else chance.getrandbits(64)
        for _ in range(chance.choice((1, 1, 2, 3))):
            value ^= 1 << chance.randrange(64)
        values.add(value)
    signed = {v - (1 << 64) if v >> 63 else v: v for v in values}
    links = near_links(spark.createDataFrame([(v,) for v in signed], "fingerprint bigint"), max_bits).collect()
    assert all(1 <= (signed[r.a] ^ signed[r.b]).bit_count() <= max_bits for r in links)
    root = {r.node: r.root for r in connected_components(spark.createDataFrame(links)).collect()}
    expected = brute_force.fingerprint_groups({s: v for s, v in signed.items()}, max_bits)
    assert {s: root.get(s, s) for s in signed} == expected


def test_one_row_of_each_near_duplicate_group_stays(spark):
    one, two, three = (" ".join(f"{name}{i}" for i in range(40)) for name in ("river", "stone", "light"))
    rows = [(1, one, "a"), (1, one, "a"), (2, one, "b"), (None, one, "c"), (2, two, "a"), (None, three, "a"), (None, three, "a")]
    found = drop_near_duplicates(documents(spark, rows)).collect()
    assert Counter(map(tuple, found)) == Counter([(1, one, "a"), (2, two, "a"), (None, three, "a")])


def test_passages_repeated_inside_and_across_texts(spark):
    words = [f"w{i}" for i in range(300)]
    rows = [
        (1, " ".join(words[:80])), (2, " ".join(["x"] + words[20:70] + ["y"] * 50)), (3, " ".join(words[100:140] * 2)),
        (4, " ".join(words[200:234])), (5, " ".join(words[200:234])), (6, " ".join(words[:60] + words[150:190])), (7, None),
    ]
    found = remove_repeated_passages(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    expected = brute_force.words_left(rows)
    assert {r.doc_id: r.passages.kept_text for r in found} == {k: " ".join(kept) for k, (_, kept) in expected.items()}


def test_benchmark_passages_in_several_passes(spark):
    items = [(f"i{i}", " ".join(f"q{i}x{j}" for j in range(14))) for i in range(20)] + [("short", "Tiny item")]
    rows = [(i, "before " + text.upper() + " after") for i, (_, text) in enumerate(items)] + [(99, "nothing here")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    bench = spark.createDataFrame(items, "item_id string, text string")
    expected = brute_force.benchmark_hits(rows, items)
    for at_once in (4_000_000, 200):
        found = find_benchmark_passages(docs, bench, words_at_once=at_once).collect()
        assert {r.doc_id: (r.contamination.n_words, sum(h.end - h.start for h in r.contamination.hits), r.contamination.item_ids)
                for r in found} == expected


def test_huge_texts_have_as_many_tokens_in_chunks():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    chance = random.Random(5)
    prose = " ".join("".join(chance.choice("abcdeé") for _ in range(chance.randrange(1, 9))) for _ in range(3000))
    for text in (prose, "a" * 9000, " " * 9000, prose[:4000] + "?!" * 3000 + prose[:4000], "日本語" * 2500):
        assert count_tokens(tokenizer, text, chunk=1000, overlap=60) == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_huge_texts_without_blanks_are_spliced():
    from tokenizers import Tokenizer

    class Counting:
        characters = 0

        def encode(self, text, add_special_tokens):
            self.characters += len(text)
            return tokenizer.encode(text, add_special_tokens=add_special_tokens)

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    chance, counting = random.Random(8), Counting()
    text = "".join("".join(chance.choice("天地玄黄宇宙洪荒日月盈昃") for _ in range(chance.randint(3, 20))) + "，" for _ in range(3000))
    assert count_tokens(counting, text, chunk=1000, overlap=200) == len(tokenizer.encode(text, add_special_tokens=False).ids)
    assert counting.characters < 2 * len(text)


def test_long_texts_count_as_several_values_of_a_broadcast(spark):
    short = spark.createDataFrame([("a", ["b"])], "name string, words array<string>")
    assert broadcast_if_small(short, "words", max_values=10) is not short
    for row in (("a" * 1000, ["b"]), ("a", ["b" * 1000])):
        long = spark.createDataFrame([row], short.schema)
        assert broadcast_if_small(long, "words", max_values=10) is long


def test_rules_are_mined_from_labelled_urls(spark):
    labelled = [(f"http://site{i % 7}.org/casino/{i}", True) for i in range(60)]
    labelled += [(f"http://site{i % 7}.org/news/{i}", i % 10 == 0) for i in range(60)]
    pages = [(1, "http://other.org/casino/9"), (2, "http://other.org/news/9"), (3, "http://good.com/casino/9"), (4, None), (5, "casino")]
    found = filter_urls(spark.createDataFrame(pages, "page_id bigint, url string"),
                        spark.createDataFrame(labelled, "url string, block boolean"), [("good.com", "/", "allow")]).collect()
    assert {r.page_id: (r.url_filter.rule, r.url_filter.verdict) for r in found} == {
        1: (None, "block"), 2: (None, "allow"), 3: ("good.com/", "allow"), 4: (None, "allow"), 5: (None, "allow")}


def test_rules_use_all_tokens_of_long_urls(spark):
    chance = random.Random(4)

    def slug(last):
        return "-".join(["".join(chance.choice("abcdefgh") for _ in range(9)) for _ in range(15)] + [last])

    shared = "/".join(f"part{chr(97 + i)}" for i in range(26))
    labelled = [(f"http://site.org/{slug('win')}", True) for _ in range(30)]
    labelled += [(f"http://site.org/{slug('walk')}", False) for _ in range(60)]
    labelled += [(f"http://far.org/{shared}/{i}", True) for i in range(30)]
    pages = [(1, f"http://new.org/{slug('win')}"), (2, f"http://new.org/{slug('walk')}"), (3, "http://new.org/partz/1"), (4, "http://new.org/1")]
    found = filter_urls(spark.createDataFrame(pages, "page_id bigint, url string"),
                        spark.createDataFrame(labelled, "url string, block boolean"), []).collect()
    assert {r.page_id: r.url_filter.verdict for r in found} == {1: "block", 2: "allow", 3: "block", 4: "allow"}


def test_a_rule_needs_as_many_urls_in_a_large_table(spark):
    labelled = spark.range(100_000).select(
        F.when(F.col("id") < 20, F.concat(F.lit("http://bad.org/"), "id")).when(F.col("id") < 39, F.concat(F.lit("http://rare.net/"), "id"))
        .otherwise(F.concat(F.lit("http://good.org/"), "id")).alias("url"), (F.col("id") < 39).alias("block"))
    pages = spark.createDataFrame([(1, "http://bad.org/x"), (2, "http://rare.net/x"), (3, "http://good.org/x")], "page_id bigint, url string")
    found = filter_urls(pages, labelled, []).collect()
    assert {r.page_id: r.url_filter.verdict for r in found} == {1: "block", 2: "allow", 3: "allow"}


def test_long_urls_of_one_vocabulary_are_mined_quickly(spark):
    chance, words = random.Random(6), [a + b for a in "abcdef" for b in "vwxyz"]
    labelled = [(f"http://s{i % 50}.org/{'-'.join(chance.sample(words, 25))}", True) for i in range(1000)]
    labelled += [(f"http://s{i % 50}.org/news-{'-'.join(chance.sample(words, 3))}", False) for i in range(3000)]
    pages = spark.createDataFrame([(1, f"http://new.org/{'-'.join(words[:20])}"), (2, "http://new.org/news-today")], "page_id bigint, url string")
    found = filter_urls(pages, spark.createDataFrame(labelled, "url string, block boolean"), []).collect()
    assert {r.page_id: r.url_filter.verdict for r in found} == {1: "block", 2: "allow"}


# A made-up page with everything that isn't its article.
PAGE = """<html><head><title>T</title><style>p{}</style></head><body><nav><a>Menu</a></nav><header>Site</header>
<div class="cookie-notice">Accept</div><article><h1>Fish &amp;  chips</h1><p>First <b>bold</b>
line<p>Second<br>line<script>x("</p>")</script><ul><li>a<li>b</ul><div class="advert">Buy</div><form>Mail</form></article>
<section id="comments"><p>Reader says</p></section><aside>More</aside><footer>&copy; Site</footer></body></html>"""


def test_main_text_of_a_page(spark):
    pages = spark.createDataFrame([(1, "http://a.b/1", PAGE), (2, None, None), (3, "http://a.b/3", "just text")],
                                  "page_id bigint, url string, html string")
    assert {r.page_id: r.main_text for r in extract_main_text(pages).collect()} == {
        1: "Fish & chips\nFirst bold line\nSecond line\na\nb", 2: "", 3: "just text"}


@pytest.mark.parametrize("html, text", [
    ('<div class="content-sidebar-wrap"><main><p>Story</p></main><div class="sidebar">More</div></div>', "Story"),
    ('<div class="sidebar"><main><p>Story</p></main></div><p>Imprint</p>', "Story"),
    ('<div class="overlay"><article><p>Story</p></article></div>', "Story"),
    ('<article><header class="entry-header"><h1>Title</h1></header><div class="header">By A</div><p>Story</p></article>',
     "Title\nBy A\nStory"),
    ('<div class="has-sidebar"><div class="post-header">Title</div><p>Story</p></div><div class="site-footer">Imprint</div>',
     "Title\nStory"),
    ('<div><p>Story</p></div><div id="comments"><article>Reader says</article></div>', "Story"),
    ('<main><p>Story</p><div class="post-comments"><article>Reader says</article></div></main>', "Story"),
    ('<article>Story</article><div class="left sidebar"><article>Teaser</article></div>', "Story"),
])
def test_names_remove_only_what_they_name(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("icon", ['<svg class="i"/>', "<math />", "<svg><text>Icon</text></svg>"])
def test_text_after_an_icon_stays(icon):
    assert main_text(f"<article><p>Before</p>{icon}<p>After</p></article>") == "Before\nAfter"


def test_elements_repeated_by_a_site_are_removed(spark):
    def page(i, box):
        return f'<body><div class="k1"><p>Follow our channel</p></div><div class="k2"><p>Story {i} tells {i * 7}</p></div>{box}</body>'

    pages = [(i, f"http://site.org/{i}", page(i, "")) for i in range(15)] + [(99, "http://small.org/1", page(99, ""))]
    found = {r.page_id: r.main_text for r in extract_main_text(
        spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert found[3] == "Story 3 tells 21"
    assert found[99] == "Follow our channel\nStory 99 tells 693"


def test_copies_of_a_page_are_no_template(spark):
    def page(i):
        return f'<body><div id="content"><p>Story {i if i < 20 else "copied"}</p></div></body>'

    pages = [(i, f"http://site.org/{i}", page(i)) for i in range(100)]
    found = {r.page_id: r.main_text for r in extract_main_text(
        spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert found == {i: f"Story {i if i < 20 else 'copied'}" for i in range(100)}


def test_a_page_keeps_its_own_text_where_others_have_a_template(spark):
    def page(i):
        return f'<body><div class="k1"><p>{"Storm tonight" if i == 7 else "Follow us"}</p></div><p>Story {i}</p></body>'

    pages = [(i, f"http://site.org/{i}", page(i)) for i in range(60)]
    found = {r.page_id: r.main_text for r in extract_main_text(
        spark.createDataFrame(pages, "page_id bigint, url string, html string")).collect()}
    assert found == {i: f"Story {i}" for i in range(60)} | {7: "Storm tonight\nStory 7"}


def test_quality_needs_both_labels_and_tells_texts_apart(spark):
    chance = random.Random(1)
    good = [" ".join(chance.choice(["river", "stone", "light", "house", "green"]) for _ in range(60)) for _ in range(60)]
    bad = [" ".join(chance.choice(["$$$", "!!!", "WIN", "###", "FREE"]) for _ in range(60)) for _ in range(60)]
    rows = [(i, text) for i, text in enumerate(good + bad)]
    docs = spark.createDataFrame([*rows, (500, None), (501, "")], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, int(i < 60)) for i in range(0, 120, 2)] + [(500, 0), (None, 1), (7, None)], "doc_id bigint, quality int")
    model = fit_quality_model(docs, labels)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", quality_score(F.col("text"), model).alias("score")).collect()}
    assert all((scores[i] >= 0.5) == (i < 60) for i in range(120))
    assert 0 <= scores[500] == scores[501] <= 1
    for few in (labels.where("quality = 1"), labels.limit(0)):  # nothing to tell apart
        undecided = fit_quality_model(docs, few)
        assert {r.score for r in docs.select(quality_score(F.col("text"), undecided).alias("score")).collect()} == {0.5}


def test_boilerplate_threshold_counts_distinct_sites(spark):
    rows = [(i, f"Shared line\nOwn {i}\nRare line" if i < 9 else f"Shared line\nOwn {i}", f"s{i}") for i in range(12)]
    rows += [(100 + i, "One site only", "s0") for i in range(30)]
    found = {r.doc_id: r.text for r in remove_boilerplate(documents(spark, rows)).collect()}
    assert found[0] == "Shared line\nOwn 0\nRare line" and found[5] == "Own 5\nRare line" and found[11] == "Own 11"
    assert found[129] == "One site only"


def test_boilerplate_lines_may_be_long(spark):
    notice = " ".join(f"term{i}" for i in range(200))
    rows = [(i, f"Own {i}\n{notice}", f"s{i}") for i in range(12)]
    found = {r.doc_id: r.text for r in remove_boilerplate(documents(spark, rows)).collect()}
    assert found == {0: f"Own 0\n{notice}"} | {i: f"Own {i}" for i in range(1, 12)}


def test_a_document_of_very_many_boilerplate_lines(spark):
    lines = [f"line {i}" for i in range(100_000)]
    rows = [(i, "\n".join(lines), f"s{i}") for i in range(10)] + [(10, "\n".join([*lines, "own", ""]), "s10"), (11, None, "s11")]
    found = {r.doc_id: r.text for r in remove_boilerplate(documents(spark, rows)).collect()}
    assert found == {0: rows[0][1]} | {i: "" for i in range(1, 10)} | {10: "own\n", 11: None}


def test_a_text_that_fills_a_third_of_the_rows(spark):
    rows = [(i, "Hot text" if i % 3 == 0 else f"text {i % 500}", "a") for i in range(3000)]
    found = exact_duplicates(documents(spark, rows)).collect()
    expected = brute_force.exact_groups([(i, text) for i, text, _ in rows])
    assert {r.doc_id: (r.keep_id, r.group_size) for r in found} == expected


def test_the_filter_of_repeated_hashes_misses_none(spark):
    hashes = spark.range(3000).select(F.xxhash64("id").alias("hash"))
    assert hashes.where(may_hold(hashes, F.col("hash"))).count() == 3000
    others = spark.range(10_000, 20_000).select(F.xxhash64("id").alias("hash"))
    assert others.where(may_hold(hashes, F.col("hash"))).count() < 1500
    assert others.where(may_hold(hashes.limit(0), F.col("hash"))).count() == 0


def test_copies_of_a_mix(spark):
    rows = [(i, " ".join(["w"] * (i % 5 + 1)), "ab"[i % 2]) for i in range(200)] + [(999, None, "a")]
    docs = documents(spark, rows)
    plan = mix_sources(docs)
    taken = {r.doc_id: r.copies for r in plan.collect()}
    assert max(taken.values()) <= 2 and taken[999] == 1
    assert Counter(r.doc_id for r in take_copies(docs, plan).collect()) == Counter({k: v for k, v in taken.items() if v})


def test_pipeline_keeps_good_unique_clean_documents(spark):
    import corpus_pipeline
    from tests.conftest import table_folder

    folder = table_folder("sf0.001")
    before = spark.read.parquet(f"{folder}/documents.parquet")
    after = corpus_pipeline.run(spark, folder)
    assert set(before.columns) < set(after.columns)
    ids = {r.doc_id for r in after.select("doc_id").collect()}
    assert ids <= {r.doc_id for r in before.select("doc_id").collect()} and len(ids) > before.count() / 4
    assert near_duplicate_groups(after.dropDuplicates(["doc_id"])).where("doc_id != component_id").count() == 0
    left = find_benchmark_passages(after, spark.read.parquet(f"{folder}/benchmark.parquet"))
    assert left.where(F.size("contamination.hits") > 0).count() == 0
    assert np.isfinite(after.count())


def pipeline_stages():
    import corpus_pipeline

    return corpus_pipeline.STAGES


@pytest.mark.parametrize("number", range(5))
def test_every_pipeline_stage_takes_odd_and_empty_tables(spark, number):
    from tests.conftest import table_folder

    folder, (_, stage) = table_folder("odd"), pipeline_stages()[number]
    table = spark.read.parquet(f"{folder}/documents.parquet")
    odd = table.limit(0).unionByName(spark.createDataFrame(ODD, DOCUMENTS), allowMissingColumns=True)
    for given in (table, odd, table.limit(0)):
        kept = stage(spark, given, folder)
        assert set(given.columns) <= set(kept.columns)
        assert (kept.count() > 0) == (given.count() > 0)


def test_documents_of_shared_lines_and_blank_ones_go(spark):
    shared = [(i, f"Shared A\nShared B\nOwn {i}", f"s{i}") for i in range(12)]
    rows = documents(spark, [*shared, (50, "Shared A\n\n \t\nShared B", "s3"), (51, "\n", "s4")]).withColumn("n_chars", F.length("text"))
    kept = {r.doc_id: r.text for r in dict(pipeline_stages())["line dedup"](spark, rows, "").collect()}
    assert 50 not in kept and kept[51] == "\n" and kept[5] == "Own 5"

"""The corpus queries over whole tables, against plain Python and held-out labels."""

from __future__ import annotations

import hashlib
import html
import os
import re

import pytest

from roadstats.llm import queries
from tests.conftest import table_folder
from tests.llm import brute_force


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return table_folder(request.param)


def texts(spark, folder, name="documents", key="doc_id"):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{name}.parquet").select(key, "text").collect()]


def test_benchmark_contamination(spark, folder):
    expected = brute_force.benchmark_hits(texts(spark, folder), texts(spark, folder, "benchmark", "item_id"))
    found = {r.doc_id: r for r in queries.benchmark_contamination(spark, folder).collect()}
    assert {k: (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) for k, r in found.items()} == {
        k: (n, hit, len(items), sha256(",".join(items)), hit > 0) for k, (n, hit, items) in expected.items()}
    assert any(r.contaminated for r in found.values())


def test_simhash_components(spark, folder):
    prints = {k: brute_force.fingerprint(text) for k, text in texts(spark, folder)}
    groups = brute_force.fingerprint_groups(prints)
    found = queries.simhash_components(spark, folder).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in found} == {
        k: (f"{value:016x}", groups[k]) for k, value in prints.items()}


def test_page_main_text(spark, folder):
    """An article is a heading and the text of the document that its URL numbers."""
    documents = dict(texts(spark, folder))
    found = {r.page_id: r for r in queries.page_main_text(spark, folder).collect()}
    pages = spark.read.parquet(f"{folder}/pages.parquet").collect()
    assert len(found) == len(pages)
    compared = 0
    for page in pages:
        number = re.search(r"://[^/?#]*/[^?#]*?(\d+)", page.url or "")
        text = documents.get(int(number.group(1))) if number else None
        if page.html and text is not None:
            heading = html.unescape(re.search("<h1>(.*?)</h1>", page.html).group(1))
            blocks = [" ".join(line.split()) for line in (heading, *text.split("\n"))]
            expected = "\n".join(block for block in blocks if block)
            assert (found[page.page_id].text, found[page.page_id].n_chars) == (expected, len(expected))
            compared += 1
    assert compared > 0.9 * len(pages)


def test_repeated_passages(spark, folder):
    expected = brute_force.words_left(texts(spark, folder))
    found = queries.repeated_passages(spark, folder).collect()
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept_sha256) for r in found} == {
        k: (n, n - len(kept), sha256(" ".join(kept))) for k, (n, kept) in expected.items()}


def test_exact_duplicate_groups(spark, folder):
    rows = texts(spark, folder)
    expected = brute_force.exact_groups(rows)
    found = queries.exact_duplicate_groups(spark, folder).collect()
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in found} == {
        k: (*expected[k], k == expected[k][0], sha256(brute_force.lower_ascii(text or ""))) for k, text in rows}


def test_boilerplate_free_documents(spark, folder):
    rows = [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "source").collect()]
    expected = brute_force.without_boilerplate(rows)
    found = queries.boilerplate_free_documents(spark, folder).collect()
    assert {r.doc_id: (r.text, r.n_removed) for r in found} == expected


def test_document_tokens(spark, folder):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = texts(spark, folder)
    encoded = tokenizer.encode_batch([text or "" for _, text in rows], add_special_tokens=False)
    found = queries.document_tokens(spark, folder).collect()
    assert {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in found} == {
        k: (len((text or "").encode()), len(e.ids), len(e.ids) > 512) for (k, text), e in zip(rows, encoded)}


def test_source_mix_reaches_its_targets(spark, folder):
    found = queries.source_mix(spark, folder).collect()
    assert len(found) == spark.read.parquet(f"{folder}/documents.parquet").count()
    own, targets, taken = {}, {}, {}
    for r in found:
        assert 0 <= r.taken <= 2 * r["size"]
        own[r.source], targets[r.source] = r.source_size, r.target
        taken[r.source] = taken.get(r.source, 0) + r.taken
    expected = brute_force.source_targets(own, (3, 1, 2), 1.5, 2)
    for source, target in expected.items():
        assert targets[source] == pytest.approx(target)
        assert taken[source] == pytest.approx(target, rel=0.02, abs=20)
    assert sorted(found, key=lambda r: r.doc_id) == sorted(queries.source_mix(spark, folder).collect(), key=lambda r: r.doc_id)


def test_document_quality_on_held_out_labels(spark):
    folder = table_folder("sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality").where("quality is not null")
    found = queries.document_quality(spark, folder)
    unseen = found.where("held_out").join(labels, "doc_id").collect()
    assert sum(r.predicted == r.quality for r in unseen) >= 0.95 * len(unseen)
    bad = [r for r in unseen if r.quality == 0]
    assert sum(r.predicted == 0 for r in bad) >= 0.8 * len(bad)
    assert found.where("score is null or score < 0 or score > 1").count() == 0


def test_url_verdicts_follow_the_longest_rule(spark, folder):
    found = queries.url_verdicts(spark, folder).collect()
    pages = {r.page_id: r.url for r in spark.read.parquet(f"{folder}/pages.parquet").collect()}
    assert len(found) == len(pages)
    for r in found:
        host, path = brute_force.host_and_path(pages[r.page_id])
        assert (r.host, r.path) == (host, path)
        rule = brute_force.longest_rule(host, path, queries.URL_RULES)
        assert r.rule == (rule and rule[0] + rule[1])
        assert r.verdict == rule[2] if rule else r.verdict in ("allow", "block")

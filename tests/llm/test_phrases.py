"""Collocations against a plain count of all phrases."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from roadstats.llm import phrases, queries
from tests.conftest import table_folder
from tests.llm.brute_force import lower_ascii


def brute_force(rows, min_count: int = 100, top: int = 2000) -> set:
    """All phrases of up to five words counted one by one, then scored."""
    counts = defaultdict(Counter)
    for group, text in rows:
        for piece in re.split("[.,;:!?\n-\r]", lower_ascii(text or "")):
            words = re.findall("[^ \t]+", piece)
            for size in range(1, 6):
                for i in range(len(words) - size + 1):
                    counts["und" if group is None else group][tuple(words[i:i + size])] += 1
    result = set()
    for group, seen in counts.items():
        n = sum(count for phrase, count in seen.items() if len(phrase) == 1)
        candidates = {p: a for p, a in seen.items() if len(p) > 1 and a >= min_count}
        inside = {p[i:i + size] for p, a in candidates.items() for size in range(2, len(p)) for i in range(len(p) - size + 1)
                  if a >= candidates[p[i:i + size]]}
        scored = []
        for p, a in candidates.items():
            if p not in inside:
                score, _, l, r = min((1000 * a * n // (seen[p[:k]] * seen[p[k:]]), k, seen[p[:k]], seen[p[k:]]) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), l, r))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:top], 1):
            result.add((group, rank, phrase.decode(), -a, l, r, n, -score))
    return result


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_collocations_of_the_tables(spark, name):
    rows = [tuple(r) for r in spark.read.parquet(f"{table_folder(name)}/documents.parquet").select("lang", "text").collect()]
    found = {tuple(r) for r in queries.phrase_collocations(spark, table_folder(name)).collect()}
    assert found and found == brute_force(rows)


def test_small_rows_with_long_repeats_and_odd_texts(spark, monkeypatch):
    # Small tiles and blocks, so that dense tiles, sorted pairs and several blocks all occur.
    monkeypatch.setattr(phrases, "TILE", 4)
    monkeypatch.setattr(phrases, "RANKED", 8)
    monkeypatch.setattr(phrases, "NAMES_AT_ONCE", 20)
    chance = random.Random(5)
    words = ["a", "b", "A", "é", "x-1", "c", "c", " ", "dd", "\x00"]
    rows = [(chance.choice(["en", None, "und"]), "".join(chance.choice(words) + chance.choice([" ", " ", "\t", ", ", "\r\n"]) for _ in range(40)))
            for _ in range(60)] + [("en", None), ("en", ""), ("fr", " .. "), ("en", "a b c " * 300), ("en", "a b c " * 300), (None, None)]
    documents = spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", F.lit("clash")).withColumn("count", F.lit(1))
    for top in (2000, 3):
        found = {tuple(r) for r in phrases.find_collocations(documents, min_count=5, top=top).collect()}
        assert found == brute_force(rows, 5, top)
    assert phrases.find_collocations(documents.limit(0)).count() == 0


def test_tiles_count_like_a_counter():
    chance = np.random.default_rng(2)
    ids = chance.integers(-(1 << 62), 1 << 62, 3000)
    top = np.sort(ids[:2500])
    known = phrases.Frequent(np.full(4096, 255, np.uint8), top, chance.permutation(2500))
    # The first ids are common enough to fill a tile.
    left, right = (ids[np.minimum(chance.geometric(0.002, 400_000), 2999)] for _ in range(2))
    found = {(a, b): n for a, b, n in zip(*(c.tolist() for c in phrases.count_pairs(left, right, known, known)))}
    assert found == Counter(zip(left.tolist(), right.tolist()))


def test_the_filter_holds_every_frequent_phrase(spark):
    ids = spark.range(5000).select(F.xxhash64("id").alias("id"), F.col("id").alias("count"))
    known = phrases.describe_frequent(ids)
    every = np.array([r.id for r in ids.collect()])
    assert known.holds(every).all()
    assert known.holds(np.random.default_rng(3).integers(-(1 << 62), 1 << 62, 10_000)).mean() < 0.1
    assert known.ranks(every[-3:]).tolist() == [2, 1, 0] and known.ranks(np.array([12345])).tolist() == [-1]

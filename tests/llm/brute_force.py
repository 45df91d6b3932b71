"""Plain-Python statements of what the operators return, for small inputs."""

from __future__ import annotations

import re
from collections import Counter, defaultdict

from xxhash import xxh64_intdigest

SPACED_WORD = re.compile(r"[^\x20\x09-\x0D]+")
PLAIN_WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def lower_ascii(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def benchmark_hits(documents, benchmark, window=10):
    """doc id -> (words, words hit, sorted item ids)."""
    items = defaultdict(set)
    for item, text in benchmark:
        words = PLAIN_WORD.findall(lower_ascii(text or ""))
        size = min(window, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            items[tuple(words[i:i + size])].add(str(item))
    lengths = {len(w) for w in items}
    result = {}
    for doc, text in documents:
        words = PLAIN_WORD.findall(lower_ascii(text or ""))
        hit, found = set(), set()
        for size in lengths:
            for i in range(len(words) - size + 1):
                if (key := tuple(words[i:i + size])) in items:
                    hit |= set(range(i, i + size))
                    found |= items[key]
        result[doc] = len(words), len(hit), sorted(found)
    return result


def fingerprint(text, shingle=3):
    words = SPACED_WORD.findall(lower_ascii(text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + shingle]) for i in range(max(1, len(words) - shingle + 1))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if sum(h >> bit & 1 for h in hashes) * 2 > len(hashes))


def fingerprint_groups(prints, max_bits=2):
    """doc id -> smallest id reachable through fingerprints that differ in few bits."""
    by_print = defaultdict(list)
    for doc, value in prints.items():
        by_print[value].append(doc)
    values, root = list(by_print), {v: v for v in by_print}

    def find(v):
        while root[v] != v:
            v = root[v]
        return v

    for i, a in enumerate(values):
        for b in values[:i]:
            if (a ^ b).bit_count() <= max_bits:
                root[find(a)] = find(b)
    groups = defaultdict(list)
    for value, docs in by_print.items():
        groups[find(value)] += docs
    return {doc: min(docs) for docs in groups.values() for doc in docs}


def words_left(documents, window=35):
    """doc id -> (words, words without those in windows that start at several places)."""
    words = {doc: SPACED_WORD.findall(text or "") for doc, text in documents}
    seen = Counter(tuple(w[i:i + window]) for w in words.values() for i in range(len(w) - window + 1))
    result = {}
    for doc, w in words.items():
        hit = {j for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for j in range(i, i + window)}
        result[doc] = len(w), [x for i, x in enumerate(w) if i not in hit]
    return result


def exact_groups(documents):
    """doc id -> (id that stays, size of the group)."""
    groups = defaultdict(list)
    for doc, text in documents:
        groups[lower_ascii(text or "")].append(doc)
    return {doc: (max(docs), len(docs)) for docs in groups.values() for doc in docs}


def without_boilerplate(documents, min_sites=10):
    """doc id -> (text without boilerplate lines, lines removed); each such line stays where it occurs first."""
    places, sites = defaultdict(list), defaultdict(set)
    for doc, text, site in sorted(documents, key=lambda row: row[0]):
        for i, line in enumerate((text or "").split("\n")):
            line = line.strip(" \t\n\v\f\r")
            if line:
                places[line].append((doc, i))
                if site is not None:
                    sites[line].add(site)
    removed = defaultdict(set)
    for line, found in places.items():
        if len(sites[line]) >= min_sites:
            for doc, i in found[1:]:
                removed[doc].add(i)
    return {doc: (text if text is None else "\n".join(x for i, x in enumerate(text.split("\n")) if i not in removed[doc]),
                  len(removed[doc])) for doc, text, _ in documents}


def source_targets(sizes, weights, share, max_copies):
    """source -> target: the excess over ``max_copies`` is dealt again until no source is above it."""
    names = sorted(sizes, key=lambda name: (name is None, name or ""))
    weight = {name: weights[i % len(weights)] for i, name in enumerate(names)}
    left, free, targets = share * sum(sizes.values()), set(names), {}
    while True:
        level = left / sum(weight[n] for n in free) if free else 0
        full = {n for n in free if level * weight[n] > max_copies * sizes[n]}
        if not full:
            return targets | {n: level * weight[n] for n in free}
        for n in full:
            targets[n] = max_copies * sizes[n]
            left -= targets[n]
        free -= full


def host_and_path(url):
    if not url or "://" not in url:
        return "", ""
    host, path = re.match(r"([^/?#]*)([^?#]*)", url.split("://", 1)[1]).groups()
    return lower_ascii(host), path


def longest_rule(host, path, rules):
    fits = [r for r in rules if (host == r[0] or host.endswith("." + r[0])) and path.startswith(r[1])]
    return max(fits, key=lambda r: len(r[0] + r[1]), default=None)

"""Main text of web pages, with a site style tree to tell templates from content."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64, xxh64_intdigest

from roadstats.llm.shared import broadcast_if_small, cut_lineage
from roadstats.llm.url_filters import host_of

_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<[!?/a-zA-Z][^>]*>?""", re.S)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements without an end tag, and elements whose content is no markup.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset("script style textarea title noscript template iframe svg math".split())
#: Elements whose start tag can close itself.
FOREIGN = frozenset("svg math".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr br".split())
#: Elements and names that mark what isn't the article.
NOISE_ELEMENTS = frozenset("nav aside footer form button select dialog menu head".split()) | RAW
NOISE_NAMES = frozenset(
    "ad ads adbox adslot advert adverts advertisement advertising banner sponsor sponsored promo promotion menu nav navbar "
    "navigation breadcrumb breadcrumbs sidebar aside footer header masthead cookie cookies consent gdpr notice alert popup "
    "modal overlay comment comments reply replies disqus share sharing social related recommended newsletter subscribe "
    "signup login search pagination pager widget toolbar complementary contentinfo".split())
#: Names of headers, which belong to the text inside an article.
HEADER_NAMES = frozenset("header masthead".split())
#: Names of what lists other people's or other pages' articles, each perhaps in an article element of its own.
LIST_NAMES = frozenset("comment comments reply replies disqus related recommended".split())
#: Words that leave a noise name what it is: "site-footer", "post-comments" and "ad-box", but not "content-sidebar".
ARTICLE_WORDS = frozenset("post entry article page story section".split())
PLACE_WORDS = frozenset(
    "site main global top bottom left right upper lower primary secondary mobile desktop sticky fixed wrap wrapper container "
    "inner outer box block area slot unit bar list item items link links button buttons "
    "icon icons label form widgets posts articles stories".split())
#: Elements that are the content by definition; neither names nor the style tree remove them.
CONTENT = frozenset("html body article main".split())
#: Text that can't belong to a page's style: the style tree looks at the other block elements.
_PLAIN = CONTENT | frozenset("p h1 h2 h3 h4 h5 h6 li dt dd tr td th tbody thead pre blockquote figure".split())


@lru_cache(1 << 16)
def noise_word(name: str, in_article: bool) -> str | None:
    """The noise that a single class, id or role names as a whole, or null."""
    parts = [part.lower() for part in _NAME_PART.findall(name)]
    while parts and parts[-1] in PLACE_WORDS:
        parts.pop()
    if not parts or parts[-1] not in NOISE_NAMES or not NOISE_NAMES | PLACE_WORDS | ARTICLE_WORDS >= set(parts):
        return None
    if parts[-1] in HEADER_NAMES and (in_article or not ARTICLE_WORDS.isdisjoint(parts)):
        return None
    return parts[-1]


@dataclass(eq=False)
class Element:
    tag: str
    names: str
    path: int
    in_article: bool
    children: list[str] = field(default_factory=list)
    text: object = None
    #: The ``article`` and ``main`` elements inside.
    holds: set[str] = field(default_factory=set)

    @property
    def is_noise_element(self) -> bool:
        return self.tag in NOISE_ELEMENTS or (self.tag == "header" and not self.in_article)

    @property
    def noise_names(self) -> set[str]:
        if not self.names or self.tag in CONTENT:
            return set()
        return {word for name in self.names.split() if (word := noise_word(name, self.in_article))}


def walk(html: str) -> Iterator[tuple[str, Element | str]]:
    """The page as ``open``, ``close`` and ``text`` steps, with missing end tags supplied."""
    stack = [Element("", "", 0, False)]

    def close_down_to(depth: int) -> Iterator[tuple[str, Element]]:
        while len(stack) > depth:
            yield "close", stack.pop()

    at = 0
    while at < len(html):
        found = _MARKUP.search(html, at)
        if not found:
            yield "text", html[at:]
            break
        if found.start() > at:
            yield "text", html[at:found.start()]
        at = found.end()
        if not found[2]:
            continue
        tag = found[2].lower()
        if found[1]:
            depth = next((i for i in range(len(stack) - 1, 0, -1) if stack[i].tag == tag), 0)
            if depth:
                yield from close_down_to(depth)
            continue
        if tag not in INLINE:
            # A block ends an open paragraph, and a list item the one before it.
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == "p" or (tag == stack[i].tag == "li"):
                    yield from close_down_to(i)
                    break
                if stack[i].tag not in INLINE:
                    break
        parent = stack[-1]
        names = " ".join("".join(n) for n in _NAMES.findall(found[3])) if found[3] else ""
        parent.children.append(tag)
        path = xxh64_intdigest(f"{parent.path} {tag} {names}") if tag not in INLINE else parent.path
        element = Element(tag, names, path, parent.in_article or tag in ("article", "main"))
        if tag in ("article", "main"):
            for outer in reversed(stack):
                if tag in outer.holds:
                    break
                outer.holds.add(tag)
        yield "open", element
        closed = tag in VOID or found[3].endswith("/")
        if tag in RAW and not (closed and tag in FOREIGN):
            end = re.compile(f"</{re.escape(tag)}[^>]*>", re.I).search(html, at)
            at = end.end() if end else len(html)
        if closed or tag in RAW:
            yield "close", element
        else:
            stack.append(element)
    yield from close_down_to(1)


def hash_texts(steps: list[tuple[str, Element | str]]) -> list[Element]:
    """The elements that could be part of a template, each with a hash of its path and text."""
    found, tracked = [], []
    for step, value in steps:
        if step == "text":
            words = " ".join(value.split()) if tracked else ""
            for element in tracked:
                element.text.update(words)
        elif value.tag in INLINE or value.tag in _PLAIN or value.tag in NOISE_ELEMENTS:
            continue
        elif step == "open":
            value.text = xxh64(seed=value.path)
            tracked.append(value)
        else:
            tracked.remove(value)
            found.append(value)
    return found


def noise_elements(steps: list[tuple[str, Element | str]]) -> tuple[set[Element], bool]:
    """The outermost elements that aren't the article, and whether the page marks its article by an element.

    A name doesn't remove the page's ``main`` element with what it stands for, nor its
    articles, unless others stand elsewhere or the name is that of a list of articles.
    """
    noise: set[Element] = set()
    named: list[Element] = []
    marked, outer, outer_named = False, None, None
    for step, value in steps:
        if step == "text":
            continue
        if step == "close":
            outer = None if value is outer else outer
            outer_named = None if value is outer_named else outer_named
        elif outer is None:
            if value.is_noise_element:
                noise.add(value)
                outer = value
            elif names := value.noise_names:
                if "main" in value.holds:
                    continue
                if value.holds and not names & LIST_NAMES:
                    named.append(value)
                    outer_named = outer_named or value
                else:
                    noise.add(value)
                    outer = value
            elif value.tag in ("article", "main") and outer_named is None:
                marked = True
    return noise.union(named) if marked else noise, marked


def article_text(steps: list[tuple[str, Element | str]], template: Collection[Element] = ()) -> str:
    """The article's blocks, one a line, without noise and without the elements in ``template``."""
    everything: list[str] = []
    article: list[str] = []
    left_out, marked = noise_elements(steps)
    left_out = left_out.union(template)
    has_article, depth, noise, words, inside = False, 0, 0, [], False

    def end_block() -> None:
        text = " ".join(unescape("".join(words)).split())
        words.clear()
        if text:
            everything.append(text)
            if inside:
                article.append(text)

    for step, value in steps:
        if step == "text":
            if not noise:
                words.append(value)
            continue
        if value.tag == "br":
            words.append(" ")
        elif value.tag not in INLINE:
            end_block()
        if step == "open":
            depth += 1
            if not noise and value in left_out:
                noise = depth
            has_article |= marked and value.in_article and not noise
        else:
            if noise == depth:
                noise = 0
            depth -= 1
        inside = value.in_article if step == "open" else value.in_article and value.tag not in ("article", "main")
    end_block()
    return "\n".join(article if has_article else everything)


def main_text(html: str, template: frozenset[int] = frozenset()) -> str:
    """The text of a page's article, without the elements whose hash (see ``hash_texts``) is in ``template``."""
    steps = list(walk(html))
    return article_text(steps, [e for e in hash_texts(steps) if e.text.intdigest() in template] if template else ())


def style_nodes(html: str) -> list[tuple[int, int, int, int]]:
    """The page's article, and path, presentation (child elements) and content (text) of each possible template element."""
    steps = list(walk(html))
    page = xxh64_intdigest(article_text(steps))
    return [(page, element.path, xxh64_intdigest(" ".join(dict.fromkeys(element.children))), element.text.intdigest())
            for element in hash_texts(steps)]


_NODES = pa.list_(pa.struct([("page", pa.int64()), ("path", pa.int64()), ("shape", pa.int64()), ("content", pa.int64())]))


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _style_nodes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for pages in batches:
        yield pa.array([[dict(zip(("page", "path", "shape", "content"), map(_signed, node))) for node in style_nodes(page.as_py() or "")]
                        for page in pages], _NODES)


def _main_text(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    for pages, templates in batches:
        yield pa.array([main_text(page.as_py() or "", frozenset(value % (1 << 64) for value in values.as_py() or ()))
                        for page, values in zip(pages, templates)], pa.string())


def template_elements(pages: DataFrame, min_pages: int, min_importance: float) -> DataFrame:
    """Elements that each host repeats: ``host`` and ``template``, hashes of their paths and texts.

    ``pages`` has ``host`` and ``html``. The pages of a host are merged into one style tree
    by counting, for each element path, on how many pages each set of child elements and
    each text occurs. Pages with the same article count once, so copies of a page don't
    make its article a template. A path's importance is the larger of the two entropies,
    relative to that of as many different values as were counted: near 1 where every page
    differs, 0 where all are alike. At paths of low importance, the texts that occur on
    several pages are the template; a text that a single page has there is its own.
    """
    find_nodes = F.arrow_udf(_style_nodes, "array<struct<page:bigint,path:bigint,shape:bigint,content:bigint>>")
    nodes = pages.select("host", F.explode(find_nodes("html")).alias("node")).select("host", "node.*").distinct()
    values = cut_lineage(nodes.select("host", "path", F.explode(F.array(
        F.struct(F.lit("shape").alias("kind"), F.col("shape").alias("value")),
        F.struct(F.lit("content").alias("kind"), F.col("content").alias("value")))).alias("seen")).groupBy(
        "host", "path", "seen").agg(F.count("*").alias("n")))
    total = F.sum("n")
    entropy = F.log(total) - F.sum(F.col("n") * F.log("n")) / total
    importance = values.groupBy("host", "path", F.col("seen.kind").alias("kind")).agg(
        total.alias("elements"), (entropy / F.log(F.greatest(total, F.lit(2)))).alias("importance"))
    low = broadcast_if_small(cut_lineage(importance.groupBy("host", "path").agg(
        F.max("elements").alias("elements"), F.max("importance").alias("importance")).where(
        (F.col("elements") >= min_pages) & (F.col("importance") < min_importance)).select("host", "path")))
    repeated = values.where((F.col("seen.kind") == "content") & (F.col("n") > 1)).join(low, ["host", "path"], "left_semi")
    return repeated.groupBy("host").agg(F.collect_set("seen.value").alias("template"))


def extract_main_text(pages: DataFrame, url_column: str = "url", html_column: str = "html", min_pages: int = 10,
                      min_importance: float = 0.3) -> DataFrame:
    """Extract the article of every page: all columns of ``pages`` and a string ``main_text``.

    Left out are menus, headers, footers, sidebars, notices, adverts, forms, scripts,
    styles and reader comments, told by their elements and by class, id and role, as well
    as elements that a host repeats on its pages (see ``template_elements``), if it has at
    least ``min_pages`` of them. Where a page has an ``article`` or ``main`` element,
    only text inside it counts. Character references are decoded, white space inside a
    block becomes one space, and blocks are joined by line feeds.

    A null or empty page has an empty text. Pages without a host share one style tree.
    """
    columns = [c for c in pages.columns if c != "main_text"]
    templates = broadcast_if_small(cut_lineage(template_elements(
        pages.select(host_of(F.col(url_column)).alias("host"), F.col(html_column).alias("html")), min_pages, min_importance)), "template")
    joined = pages.select(*columns, host_of(F.col(url_column)).alias("template_host")).join(
        templates.select(F.col("host").alias("template_host"), F.col("template").alias("template_list")), "template_host", "left")
    return joined.select(*columns, F.arrow_udf(_main_text, "string")(html_column, "template_list").alias("main_text"))

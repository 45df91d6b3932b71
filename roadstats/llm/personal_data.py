"""Personal data in texts: fixed formats prove some spans, and a boosted model finds more like them."""

from __future__ import annotations

import re
import string
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadstats.llm.boosted_trees import BoostedTrees, fit_boosted_trees, logistic

KINDS = ("email", "ip", "card", "phone")

Span = tuple[str, int, int]

# --- spans proved by their format ----------------------------------------------
_LOCAL = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
# Runs of digits are entered at their start alone, so long ones take linear time.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def _emails(text: str) -> Iterator[Span]:
    # Found from the @ outwards: a search for the part before it would try every letter of the text.
    free, at = 0, text.find("@")
    while at >= 0:
        start = free + len(text[free:at].rstrip(_LOCAL))
        domain = _DOMAIN.match(text, at + 1)
        free = at + 1
        if domain and start < at:
            yield "email", start, domain.end()
            free = domain.end()
        at = text.find("@", free)


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def proven_spans(text: str) -> list[Span]:
    """Spans (kind, start, end) whose format leaves no doubt, by kind and start.

    Per kind, matches are taken from the left and don't overlap; a match that fails its
    check (parts of an address over 255, number of digits, check digit) is given up whole.
    """
    found = list(_emails(text))
    for m in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part.lstrip("0") or 0) <= 255 for part in m.group().split(".")):
            found.append(("ip", m.start(), m.end()))
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m.group())
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", m.start(), m.end()))
    for m in _PHONE.finditer(text):
        if 8 <= len(re.findall("[0-9]", m.group())) <= 15:
            found.append(("phone", m.start(), m.end()))
    return found


# --- candidates ------------------------------------------------------------------
#: Loose patterns that miss little; spans of several kinds overlap freely.
CANDIDATES = {
    "email": re.compile(r"(?<![\w.+-])[\w.+-]{1,64}\s?(?:@|\(at\)|\[at\])\s?[\w-]{1,64}(?:\s?(?:\.|\(dot\)|\[dot\])\s?[\w-]{1,64}){1,5}"),
    "ip": re.compile(r"(?<![\w.:])(?:[0-9]{1,4}(?:\.[0-9]{1,4}){3}|[0-9A-Fa-f]{1,4}(?:::?[0-9A-Fa-f]{1,4}){3,7})(?![\w:])"),
    "card": re.compile(r"(?<!\w)[0-9](?:[ -]?[0-9]){12,18}(?!\w)"),
    "phone": re.compile(r"(?<!\w)\+?\(?[0-9](?:[ ()./-]{0,3}[0-9]){6,14}(?!\w)"),
}
#: Characters before a candidate that count as its context, and the columns its words are hashed to.
CONTEXT, WORD_COLUMNS = 40, 16


def candidate_spans(text: str) -> list[Span]:
    """Spans that may be personal data, proven ones included."""
    loose = [(kind, m.start(), m.end()) for kind, pattern in CANDIDATES.items()
             if kind != "email" or "@" in text or "at)" in text or "at]" in text for m in pattern.finditer(text)]
    return sorted({*loose, *proven_spans(text)}, key=lambda span: (KINDS.index(span[0]), *span[1:]))


def span_features(text: str, span: Span) -> list[float]:
    """Format and context of a candidate.

    What proves a span (a leading plus, the check digit, the range of an address) is left
    out, so that the model learns what else such spans have in common.
    """
    kind, start, end = span
    inside, before = text[start:end].lstrip("+"), text[max(0, start - CONTEXT):start]
    groups = [len(group) for group in re.findall("[0-9]+", inside)] or [0]
    words = re.findall(r"[^\W\d_]+", before.lower())[-2:]
    context = [0.0] * WORD_COLUMNS
    for word in words:
        context[zlib.crc32(word.encode("utf-8", "surrogatepass")) % WORD_COLUMNS] = 1.0
    follows = text[end:end + 1]
    return [
        *[float(kind == k) for k in KINDS], len(inside), sum(groups), len(groups), max(groups), min(groups), groups[0], groups[-1],
        *[inside.count(c) for c in " -.(:/@"], sum(c.isalpha() for c in inside),
        float(before[-1:].isspace() or not before), float(before[-1:] in "\"'=:#$" and bool(before)),
        float(follows.isspace() or not follows), float(follows in ".,;!?" and bool(follows)), *context]


# --- the model -------------------------------------------------------------------
@dataclass(frozen=True)
class PersonalDataModel:
    """Boosted trees with the calibration and the threshold of each kind; a threshold above 1 adds no spans."""

    trees: BoostedTrees | None
    slope: float
    offset: float
    thresholds: dict[str, float]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        return logistic(self.slope * self.trees.margin(x) + self.offset)

    def spans(self, texts: Sequence[str]) -> list[list[tuple[str, int, int, float]]]:
        """Per text, all spans to redact with their probability, 1 for proven ones, by kind and start.

        Of overlapping spans that the model adds, the likeliest stays; none overlaps a proven one.
        """
        proven = [proven_spans(text) for text in texts]
        found = [[(*span, 1.0) for span in spans] for spans in proven]
        open_kinds = {kind for kind, threshold in self.thresholds.items() if threshold <= 1}
        if not open_kinds:
            return found
        # Characters that a span covers are marked, so a text with very many spans takes linear time.
        covered = [bytearray(len(text)) for text in texts]
        for marks, spans in zip(covered, proven):
            for _, start, end in spans:
                marks[start:end] = b"\1" * (end - start)
        doubtful = [
            (i, span) for i, text in enumerate(texts) for span in candidate_spans(text)
            if span[0] in open_kinds and covered[i].find(1, span[1], span[2]) < 0]
        if doubtful:
            chance = self.probabilities(np.array([span_features(texts[i], span) for i, span in doubtful]))
            for place in np.argsort(-chance, kind="stable"):
                i, (kind, start, end) = doubtful[place]
                if chance[place] >= self.thresholds[kind] and covered[i].find(1, start, end) < 0:
                    found[i].append((kind, start, end, float(chance[place])))
                    covered[i][start:end] = b"\1" * (end - start)
        return [sorted(spans, key=lambda span: (KINDS.index(span[0]), *span[1:])) for spans in found]


def fit_personal_data_model(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                            sample: int = 4000, max_chars: int = 20_000, precision: float = 0.95) -> PersonalDataModel:
    """Learn from the proven spans of a corpus what personal data looks like.

    Fits on a bounded sample: of the documents with a digit or an @ and at most ``max_chars``
    characters, the ``sample`` with the smallest hashed ids. Candidates that a fixed format
    proves are the positive examples, all others the negative ones. Half of the documents
    train the trees; the other half calibrates their probabilities and sets each kind's
    threshold, the lowest of at least one half at which ``precision`` of the candidates are
    proven. A kind without such a threshold gets none, and only its proven spans are found.

    Rows without an id or text are ignored, and a repeated id counts once.
    """
    usable = documents.where(F.col(id_column).isNotNull() & (F.length(text_column) <= max_chars) & F.col(text_column).rlike("[0-9@]"))
    chosen = usable.select(id_column).distinct().orderBy(F.xxhash64(id_column), id_column).limit(sample)
    texts = usable.join(F.broadcast(chosen), id_column).groupBy(id_column).agg(F.min(text_column).alias("text"))
    rows, labels, kinds, held = [], [], [], []
    for number, row in enumerate(texts.orderBy(F.xxhash64(id_column), id_column).collect()):
        proven = set(proven_spans(row["text"]))
        for span in candidate_spans(row["text"]):
            rows.append(span_features(row["text"], span))
            labels.append(span in proven)
            kinds.append(span[0])
            held.append(number % 2 == 1)
    none = {kind: 2.0 for kind in KINDS}
    x, label, kind, test = np.array(rows, float), np.array(labels, bool), np.array(kinds), np.array(held, bool)
    if any(len(set(label[part])) < 2 for part in (test, ~test)):
        return PersonalDataModel(None, 1.0, 0.0, none)
    trees = fit_boosted_trees(x[~test], label[~test])
    slope, offset = calibrate(trees.margin(x[test]), label[test])
    chance = logistic(slope * trees.margin(x[test]) + offset)
    return PersonalDataModel(trees, slope, offset, {
        k: lowest_threshold(chance[kind[test] == k], label[test][kind[test] == k], precision) for k in KINDS})


def calibrate(margin: np.ndarray, label: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn margins into the logistic probabilities of ``label``."""
    x, weights = np.stack([margin, np.ones(len(margin))], axis=1), np.array([1.0, 0.0])
    for _ in range(30):
        p = logistic(x @ weights)
        weights = weights + np.linalg.solve(
            x.T @ (x * (p * (1 - p))[:, None]) + 0.1 * np.eye(2), x.T @ (label - p) - 0.1 * (weights - [1.0, 0.0]))
    return float(weights[0]), float(weights[1])


def lowest_threshold(chance: np.ndarray, label: np.ndarray, precision: float, least: float = 0.5) -> float:
    """The lowest probability from ``least`` on at which ``precision`` of the candidates are positive, or 2.

    It lies halfway to the next candidate below.
    """
    order = np.argsort(-chance)
    chance, right = chance[order], np.cumsum(label[order]) / np.arange(1, len(order) + 1)
    last_of_equal = np.r_[chance[1:] != chance[:-1], True] if len(chance) else np.empty(0, bool)
    fit = np.flatnonzero((right >= precision) & (chance >= least) & last_of_equal)
    if not len(fit):
        return 2.0
    return max(least, float(chance[fit[-1]] + np.r_[chance, 0.0][fit[-1] + 1]) / 2)


SPANS = "array<struct<kind:string,start:long,end:long,probability:double>>"


def personal_data_spans(text: Column, model: PersonalDataModel) -> Column:
    """The spans of personal data in every whole text, by kind and start, in code points; a null text has none."""
    @F.arrow_udf(SPANS)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names = ("kind", "start", "end", "probability")
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("probability", pa.float64())]))
        for texts in batches:
            found = model.spans([t.as_py() or "" for t in texts])
            yield pa.array([[dict(zip(names, span)) for span in spans] for spans in found], kind)

    return find(text)


def redacted(text: Column, spans: Column) -> Column:
    """``text`` with every span replaced by its kind in brackets; of overlapping spans, the one that starts first names both."""
    @F.arrow_udf("string")
    def replace(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, found in batches:
            yield pa.array([without_spans(t, s) for t, s in zip(texts.to_pylist(), found.to_pylist())], pa.string())

    return replace(text, spans)


def without_spans(text: str | None, spans: Sequence[dict] | None) -> str | None:
    if text is None:
        return None
    kept, place = [], 0
    for span in sorted(spans or [], key=lambda s: (s["start"], -s["end"])):
        if span["start"] >= place:
            kept += [text[place:span["start"]], f"[{span['kind']}]"]
        place = max(place, span["end"])
    return "".join([*kept, text[place:]])


def find_personal_data(documents: DataFrame, model: PersonalDataModel, text_column: str = "text") -> DataFrame:
    """Find the email and network addresses, card and phone numbers of every document.

    Returns all columns of ``documents`` and an array ``personal_data`` of ``kind``, ``start``,
    ``end`` (code points, the end exclusive) and ``probability``, which is 1 for spans that their
    format proves. An input column of that name is replaced. A null or empty text has no
    spans, repeated rows are treated alike, and texts of any length are searched whole.
    ``redacted`` takes the spans out of a text.
    """
    columns = [c for c in documents.columns if c != "personal_data"]
    return documents.select(*columns, personal_data_spans(F.col(text_column), model).alias("personal_data"))

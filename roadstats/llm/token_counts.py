"""Token counts of whole texts, huge ones encoded in overlapping chunks."""

from __future__ import annotations

import os
import unicodedata
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Characters encoded at once, and by how many two chunks overlap at first.
CHUNK, OVERLAP = 200_000, 2_000


def count_tokens(tokenizer, text: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> int:
    """Tokens of ``text``, with at most about ``chunk`` characters encoded at a time.

    Two neighbouring chunks share an overlap. Encoded from either side, the overlap's
    tokens first differ and then agree; the chunks are spliced inside a stretch where
    all token boundaries agree and that is itself long enough to rule out chance (see
    ``splice_point``). An overlap without such a stretch is doubled, if need be up to
    the rest of the text.
    """
    if len(text) <= chunk + overlap:
        return len(tokenizer.encode(text, add_special_tokens=False).ids)
    total, start, counted_from = 0, 0, 0
    while True:
        end = min(len(text), start + chunk)
        width = overlap
        while True:
            stop = min(len(text), end + width)
            left = _offsets(tokenizer, text[start:stop], start)
            if stop == len(text):
                return total + sum(a >= counted_from for a, _ in left)
            right = _offsets(tokenizer, text[end:stop + width], end)
            cut = splice_point(text, left, right, end, stop)
            if cut is not None:
                break
            width *= 2
        total += sum(counted_from <= a < cut for a, _ in left)
        start, counted_from = end, cut


def _offsets(tokenizer, text: str, shift: int) -> list[tuple[int, int]]:
    return [(a + shift, b + shift) for a, b in tokenizer.encode(text, add_special_tokens=False).offsets]


def splice_point(text: str, left: list[tuple[int, int]], right: list[tuple[int, int]], start: int, end: int) -> int | None:
    """A character in the overlap ``start`` to ``end`` at which both encodings may be joined, or None.

    It lies between a letter and a space, line end or punctuation mark, where the tokenizer
    always splits the text before it merges anything, and both encodings have the same tokens
    in the overlap's middle half around it. Texts written without blanks have such places, too.
    """
    low, high = start + (end - start) // 4, end - (end - start) // 4
    middle = [t for t in left if low <= t[0] and t[1] <= high]
    if not middle or middle != [t for t in right if low <= t[0] and t[1] <= high]:
        return None
    for a, _ in middle[len(middle) // 2:]:
        if text[a - 1].isalpha() and (text[a] == "\n" or unicodedata.category(text[a])[0] in "PZ"):
            return a
    return None


def token_counts(documents: DataFrame, tokenizer_file: str | None = None, text_column: str = "text",
                 limit: int = 512) -> DataFrame:
    """Count the tokens of every whole text with a ``tokenizers`` file.

    Returns all columns of ``documents`` and a struct ``tokens`` with ``n_bytes``
    (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens). No begin, end
    or padding tokens are added and nothing is truncated. The file has to exist on
    every executor; it defaults to ``byte_bpe_50k.json`` in the folder that the
    environment variable TOKENIZER_DIR names there. A null text counts as empty.
    """
    @F.arrow_udf("long")
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
        tokenizer.no_truncation()
        tokenizer.no_padding()
        for texts in batches:
            counts = []
            for start in range(0, len(texts), 256):
                part = [t.as_py() or "" for t in texts[start:start + 256]]
                short = [t for t in part if len(t) <= CHUNK]
                encoded = iter(tokenizer.encode_batch_fast(short, add_special_tokens=False))
                counts += [len(next(encoded).ids) if len(t) <= CHUNK else count_tokens(tokenizer, t) for t in part]
            yield pa.array(counts, pa.int64())

    counted = documents.withColumn("tokens", count(text_column))
    n_bytes = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long")
    return counted.withColumn("tokens", F.struct(
        n_bytes.alias("n_bytes"), F.col("tokens").alias("n_tokens"), (F.col("tokens") > limit).alias("over_limit")))

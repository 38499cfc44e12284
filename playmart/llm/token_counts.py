"""Token counts per section, from one encoding of the whole document."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.llm.vocabulary import read_ranks

#: How the vocabulary splits a text before merging: English contractions, then
#: runs of letters, of digits and of other characters, each with one leading space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PIECE = regex.compile(SPLIT)
RULES = ("first", "middle", "last")
MOST_PIECES = 600_000  # kept at a time in a task's memory
LONG_PIECE = 100  # characters; longer pieces aren't kept


class TokenBytes(dict):
    """The sizes in bytes of the tokens of each piece that ``SPLIT`` gives, one
    byte per token. Words repeat, so most pieces are merged once per task."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.encoding = tiktoken.Encoding("pieces", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.sizes = np.zeros(max(ranks.values()) + 1, np.uint8)
        self.sizes[[*ranks.values()]] = [len(token) for token in ranks]

    def __missing__(self, piece: str) -> bytes:
        sizes = self.sizes[self.encoding.encode_ordinary(piece)].tobytes()
        if len(piece) < LONG_PIECE:
            if len(self) >= MOST_PIECES:
                self.clear()
            self[piece] = sizes
        return sizes

    def of(self, text: str) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, _PIECE.findall(text))), np.uint8)


def count_by_section(text: str, tokens: TokenBytes, rule: str) -> tuple[np.ndarray, np.ndarray]:
    """End offsets in characters, and token counts, of the lines of ``text``.

    A line holds its line break. Tokens come as runs of bytes; one that
    crosses a line end belongs to the line of its first, middle or last byte."""
    data = np.frombuffer(text.encode(), np.uint8)
    ends = np.append(np.flatnonzero(data == 10) + 1, len(data))
    sizes = tokens.of(text)
    last = np.cumsum(sizes, dtype=np.int64) - 1
    first = last - sizes + 1
    at = {"first": first, "middle": (first + last) // 2, "last": last}[rule]
    counts = np.diff(np.searchsorted(at, ends), prepend=0)
    if len(data) != len(text):
        characters = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        ends = characters[ends]
    return ends, counts


@lru_cache(maxsize=1)
def _token_bytes(ranks: tuple[tuple[bytes, int], ...]) -> TokenBytes:
    return TokenBytes(dict(ranks))


def section_token_counts(
    docs: DataFrame,
    fields: Sequence[str] = ("text",),
    doc_id: str = "doc_id",
    rule: str = "first",
    rank_file: str | None = None,
) -> DataFrame:
    """How many tokens each section of each document has.

    The fields of a document, joined by line breaks, are encoded once, so
    that counts add up to those of the whole document. A section is a line of
    a field with its line break. A token that crosses a section's end counts
    for the section of its ``first``, ``middle`` or ``last`` byte, by ``rule``.

    Returns the id, ``field``, ``section`` (from 0 in the document), ``start``
    and ``end`` (characters from the start of the joined fields), ``n_tokens``
    and ``doc_tokens``. A NULL field counts as an empty one, and an empty
    document has one section without tokens. Repeated rows come out
    repeatedly. Other columns are ignored.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    ranks = docs.sparkSession.sparkContext.broadcast(tuple(read_ranks(rank_file).items()))

    @F.pandas_udf("starts array<int>, ends array<int>, counts array<int>, fields array<int>, doc_tokens long")
    def count(texts: pd.Series, edges: pd.Series) -> pd.DataFrame:
        tokens, rows = _token_bytes(ranks.value), []
        for text, field_ends in zip(texts, edges):
            ends, counts = count_by_section(text, tokens, rule)
            starts = np.concatenate([[0], ends[:-1]])
            # the last line of the last field ends without a line break, so it can begin at that field's edge
            within = np.minimum(np.searchsorted(field_ends, starts, side="right"), len(field_ends) - 1)
            rows.append((starts, ends, counts, within, counts.sum()))
        return pd.DataFrame(rows, columns=["starts", "ends", "counts", "fields", "doc_tokens"])

    contents = [F.coalesce(F.col(f"`{x}`").cast("string"), F.lit("")) for x in fields]
    field_ends = F.lit(0)
    edges = []
    for content in contents:
        field_ends = field_ends + F.length(content) + 1
        edges.append(field_ends)
    counted = docs.select(
        F.col(f"`{doc_id}`").alias("id"), count(F.concat_ws("\n", *contents), F.array(*edges)).alias("lines")
    )
    # rows come out finished: carrying the arrays along would copy them for every line
    zipped = F.arrays_zip("lines.starts", "lines.ends", "lines.counts", "lines.fields")
    lines = counted.select("id", F.col("lines.doc_tokens").alias("doc_tokens"), F.posexplode(zipped).alias("section", "line"))
    return lines.select(
        F.col("id").alias(doc_id),
        F.array(*map(F.lit, fields))[F.col("line.fields")].alias("field"),
        "section",
        F.col("line.starts").alias("start"),
        F.col("line.ends").alias("end"),
        F.col("line.counts").cast("long").alias("n_tokens"),
        "doc_tokens",
    )

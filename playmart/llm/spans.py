"""Substring deduplication over sliding spans of sentences."""

from __future__ import annotations

import re
from zlib import crc32

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.sources.scratch import materialize

#: Where a sentence, or a clause of one, ends.
_END = re.compile(r"[.!?,;:]+(?=\s)|\n")
_WORD = re.compile(r"\S+")
SENTENCES, WORDS = 3, 15
REACH = 12  # words; sentences as long as this are cut into parts, none of them longer


def inner_cuts(spoken: list[str]) -> list[int]:
    """How many words stand before each cut inside a long sentence.

    Of any ``REACH`` words in a row, the one with the smallest hash ends a part.
    So a passage is cut at the same words wherever it stands, but for those
    near its ends."""
    hashes = [crc32(word.encode()) for word in spoken]
    cuts, least = [], -1
    for i in range(len(hashes) - REACH + 1):
        if least < i:
            window = hashes[i : i + REACH]
            least = i + window.index(min(window))
        elif hashes[i + REACH - 1] < hashes[least]:
            least = i + REACH - 1
        else:
            continue
        cuts.append(least + 1)
    return [x for x in cuts if x < len(spoken)]


def sentence_spans(text: str | None, sentences: int, words: int) -> tuple[list[int], np.ndarray, np.ndarray, np.ndarray]:
    """Cuts a text into sentences, long ones into parts that count as sentences,
    and hashes the span that begins at each.

    Returns the sentences' end offsets and, for every span, its first sentence,
    the one after its last, and its hash. A span is the shortest run of at
    least ``sentences`` sentences and ``words`` words. It depends on nothing
    outside, so a repeated passage has equal spans wherever it stands. One more
    span reaches to the text's end if the others don't; it is the whole text
    if this has too few sentences."""
    ends, hashes, counts, start = [], [], [], 0
    for end in [*(m.end() for m in _END.finditer(text or "")), len(text or "")]:
        spoken = text[start:end].split() if text else []
        if not spoken:
            continue
        stops = [(len(spoken), end)]
        if len(spoken) >= REACH:
            places = [m.end() for m in _WORD.finditer(text, start, end)]
            stops = [*((i, places[i - 1]) for i in inner_cuts(spoken)), *stops]
        done = 0
        for stop, place in stops:
            ends.append(place)
            hashes.append(xxhash.xxh64_digest(" ".join(spoken[done:stop])))
            counts.append(stop - done)
            done = stop
        start = end
    after = np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])
    first = np.arange(len(ends))
    last = np.maximum(np.searchsorted(after, after[:-1] + words), first + sentences)
    whole = last <= len(ends)
    first, last = first[whole], last[whole]
    if after[-1] >= words and last[-1:].sum() < len(ends):
        first, last = np.append(first, first[-1:].sum()), np.append(last, len(ends))
    run = b"".join(hashes)
    spans = [xxhash.xxh64_intdigest(run[8 * a : 8 * b]) for a, b in zip(first.tolist(), last.tolist())]
    return ends, first, last, np.array(spans, np.uint64).view(np.int64)


def drop_repeats(text: str | None, known: np.ndarray | None, sentences: int, words: int) -> tuple[str | None, int, int]:
    """The text without the sentences of spans that are in ``known`` or stood
    earlier in the text, how many sentences it had and how many of them went."""
    ends, first, last, spans = sentence_spans(text, sentences, words)
    _, earliest, which = np.unique(spans, return_index=True, return_inverse=True)
    again = first >= last[earliest[which]]
    if known is not None:
        again |= np.isin(spans, known)
    if not again.any():
        return text, len(ends), 0
    change = np.zeros(len(ends) + 1, np.int64)
    np.add.at(change, first[again], 1)
    np.add.at(change, last[again], -1)
    covered = np.cumsum(change)[:-1] > 0
    starts = [0, *ends[:-1]]
    kept = "".join(text[a:b] for a, b, gone in zip(starts, ends, covered) if not gone)
    return kept, len(ends), int(covered.sum())


def drop_repeated_spans(
    docs: DataFrame, doc_id: str = "doc_id", text: str = "text", sentences: int = SENTENCES, words: int = WORDS
) -> DataFrame:
    """Removes passages that stand in an earlier document or earlier in the same one.

    Every run of several consecutive sentences, clauses or parts of long ones is
    hashed and joined over all documents. The document with the smallest id
    keeps a repeated span; elsewhere the sentences that it covers go. With the
    default sizes, any repeated passage of over 50 words holds a whole span,
    also if it begins and ends inside sentences. The words between its ends and
    the nearest span can stay.

    Returns the id, the remaining ``text``, ``n_sentences`` and ``n_removed``,
    one row per row of ``docs``. An exact copy is left with an empty text, or
    whole if it has fewer than ``words`` words. NULL, empty and short texts
    stay. Rows that share an id count as one document, and rows with a NULL id
    are compared only with themselves. Other columns are ignored.
    """

    @F.pandas_udf("array<long>")
    def spans_of(texts: pd.Series) -> pd.Series:
        return pd.Series([np.unique(sentence_spans(x, sentences, words)[3]) for x in texts])

    @F.pandas_udf("text string, n_sentences int, n_removed int")
    def drop(texts: pd.Series, known: pd.Series) -> pd.DataFrame:
        rows = [drop_repeats(x, k, sentences, words) for x, k in zip(texts, known)]
        return pd.DataFrame(rows, columns=["text", "n_sentences", "n_removed"])

    read = docs.select(F.col(f"`{doc_id}`").alias("id"), F.col(f"`{text}`").alias("content"))
    spans = materialize(read.where("id is not null").select("id", F.explode(spans_of("content")).alias("span")), "spans")
    repeated = spans.groupBy("span").agg(F.min("id").alias("keeper"), F.max("id").alias("last")).where("keeper < last")
    known = (
        spans.join(repeated.select("span", "keeper"), "span")
        .where("id > keeper")
        .groupBy(F.col("id").alias("holder"))
        .agg(F.collect_set("span").alias("known"))
    )
    return (
        read.join(known, F.col("id") == F.col("holder"), "left")
        .select(F.col("id").alias(doc_id), drop("content", "known").alias("new"))
        .select(doc_id, "new.*")
    )

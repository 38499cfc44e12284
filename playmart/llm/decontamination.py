"""Benchmark decontamination by a prefix-filtered set join.

Each benchmark item is cut into windows of consecutive words. A document that
holds a whole window also holds the window's rarest word, so this one word, the
window's prefix in order of rarity, is enough to find every candidate. The
word's place in the window says where the window would have to lie in the
document; there it is compared in full.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from playmart.llm.text import ascii_lower, row_key
from playmart.sources.scratch import materialize

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
MOST_BROADCAST = 100_000_000  # bytes of a table of words or windows up to which it is broadcast


def words(text: Column) -> Column:
    """ASCII letters, digits and all characters beyond ASCII, A-Z in lower case."""
    return F.array_remove(F.split(ascii_lower(text), SEPARATORS), "")


def item_windows(items: DataFrame, item_id: str, text: str, window: int) -> DataFrame:
    """``item`` and ``window``, each run of ``window`` consecutive words of an
    item, repeats left out. An item shorter than a window is one window; one
    without words has none."""
    length = F.least(F.size("words"), F.lit(window))
    starts = F.sequence(F.lit(1), F.size("words") - length + 1)
    return (
        items.select(F.col(f"`{item_id}`").cast("string").alias("item"), words(F.col(f"`{text}`")).alias("words"))
        .where(F.size("words") > 0)
        .select("item", "words", length.alias("length"), F.explode(starts).alias("start"))
        .select("item", F.expr("slice(words, start, length)").alias("window"))
        .distinct()
    )


def _small(df: DataFrame, text: Column) -> bool:
    """Whether a table whose rows hold ``text`` and little else may be broadcast."""
    return (df.agg(F.sum(F.octet_length(text) + 100)).first()[0] or 0) <= MOST_BROADCAST


def rarest_words(windows: DataFrame, docs: DataFrame) -> DataFrame:
    """Adds ``word``, the window's word with the fewest uses in all documents
    (ties: the first in byte order), and ``place``, its first place from 1.

    ``docs`` has ``words``; they are read once. Words that no window holds stay
    out of the count if the windows' words can be broadcast, and else are
    counted within each task before they are shuffled."""
    vocabulary = materialize(windows.select(F.explode("window").alias("word")).distinct(), "benchmark-words")
    spoken = docs.select(F.explode("words").alias("word"))
    if _small(vocabulary, F.col("word")):
        spoken = spoken.join(F.broadcast(vocabulary), "word", "left_semi")
    uses = spoken.groupBy("word").count()
    uses = vocabulary.join(uses, "word", "left").select("word", F.coalesce("count", F.lit(0)).alias("uses"))
    rarest = (
        windows.select("number", F.explode("window").alias("word"))
        .join(uses, "word")
        .groupBy("number")
        .agg(F.min(F.struct("uses", "word"))["word"].alias("word"))
    )
    return windows.join(rarest, "number").withColumn("place", F.array_position("window", F.col("word")).cast("int"))


def occurrences(docs: DataFrame, prefixes: DataFrame, window: int) -> DataFrame:
    """Where windows lie in documents: id, key, ``start`` and ``end`` (words,
    from 1) and the window's ``number``, from one pass over ``docs``.

    If the windows are too many to be broadcast, the places of their rarest
    words are shuffled to them, each with the words around it."""
    used = docs.select("id", "key", "words", F.posexplode("words").alias("at", "word")).withColumn("before", F.lit(0))
    if _small(prefixes, F.array_join("window", " ")):
        prefixes = F.broadcast(prefixes)
    else:
        rare = materialize(prefixes.select("word").distinct(), "prefix-words")
        used = used.join(F.broadcast(rare) if _small(rare, F.col("word")) else rare, "word", "left_semi")
        before = F.greatest(F.col("at") + 1 - window, F.lit(0))
        around = F.slice("words", before + 1, F.lit(2 * window))
        used = used.select("id", "key", "word", (F.col("at") - before).alias("at"), around.alias("words"), before.alias("before"))
    first = F.col("at") + 2 - F.col("place")
    length = F.size("window")
    return (
        used.join(prefixes, "word")
        .where((first >= 1) & (first + length <= F.size("words") + 1))
        .where(F.slice("words", first, length) == F.col("window"))
        .select("id", "key", (F.col("before") + first).alias("start"), (F.col("before") + first + length).alias("end"), "number")
    )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    doc_id: str = "doc_id",
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Which words of each document lie in a passage of a benchmark item.

    Returns one row per row of ``docs``: the id, ``n_words``, ``n_hit`` (words
    inside any window of ``window`` consecutive item words), ``n_items``,
    ``items_sha256`` (of the item ids, sorted as strings and joined by commas),
    ``contaminated`` and ``row_key``, a hash of id and text. NULL, empty and wordless texts have no words and are
    clean. Items with a NULL id are matched but not listed. Repeated rows of
    either table change nothing. Other columns are ignored.

    The documents are read a fixed number of times, however large the benchmark is.
    """
    content, key = F.col(f"`{text}`"), F.col(f"`{doc_id}`")
    read = docs.select(key.alias("id"), row_key(key, content).alias("key"), words(content).alias("words"))
    held = materialize(item_windows(benchmark, item_id, item_text, window), "benchmark-windows")
    windows = held.select("window").distinct().withColumn("number", F.monotonically_increasing_id())
    windows = materialize(windows, "different-windows")
    prefixes = materialize(rarest_words(windows, read), "window-prefixes")
    found = materialize(occurrences(read, prefixes, window), "benchmark-hits")

    # words covered by overlapping windows count once
    earlier = Window.partitionBy("id", "key").orderBy("start", "end").rowsBetween(Window.unboundedPreceding, -1)
    covered_to = F.coalesce(F.max("end").over(earlier), F.lit(0))
    covered = (
        found.select("id", "key", "start", "end")
        .distinct()
        .withColumn("new", F.greatest(F.col("end") - F.greatest("start", covered_to), F.lit(0)))
        .groupBy("id", "key")
        .agg(F.sum("new").alias("n_hit"))
    )
    named = (
        found.select("id", "key", "number").distinct()
        .join(windows, "number")
        .join(held, "window")
        .select("id", "key", "item")
        .distinct()
        .groupBy("id", "key")
        .agg(F.sort_array(F.collect_set("item")).alias("items"))
    )
    each = docs.select(
        key.alias("id"),
        row_key(key, content).alias("key"),
        F.coalesce(F.regexp_count(content, F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"),
    )
    for part in (covered, named):
        part = part.select(F.col("id").alias("_id"), F.col("key").alias("_key"), *part.columns[2:])
        each = each.join(part, F.col("id").eqNullSafe(F.col("_id")) & (F.col("key") == F.col("_key")), "left").drop("_id", "_key")
    items = F.coalesce("items", F.array().cast("array<string>"))
    return each.select(
        F.col("id").alias(doc_id),
        "n_words",
        F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        F.col("n_hit").isNotNull().alias("contaminated"),
        F.col("key").alias("row_key"),
    )

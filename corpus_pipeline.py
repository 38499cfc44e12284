"""From raw documents to the shards of a training corpus, in five stages.

Each stage takes the documents that the one before it kept. Stages run one by
one, with their results written as parquet to the shared checkpoint folder, so
a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm.decontamination import find_contamination
from playmart.llm.mixing import mix_sources
from playmart.llm.quality import quality_score, train
from playmart.llm.queries import SHARDS
from playmart.llm.sharding import assign_shards
from playmart.llm.simhash import near_duplicates
from playmart.llm.text import row_key
from playmart.sources.scratch import materialize
from playmart.sources.tables import read_table


def _with_key(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Joins the documents with an operator's rows for them, by id and text."""
    rows = results.withColumnsRenamed({"doc_id": "_doc_id", "row_key": "_row_key"})
    same = docs["doc_id"].eqNullSafe(rows["_doc_id"]) & (row_key(docs["doc_id"], docs["text"]) == rows["_row_key"])
    return docs.join(rows, same, how)


def keep_good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, trained on the labelled ones, accepts."""
    model = train(docs, read_table(spark, folder, "labels"))
    return docs.where(quality_score(docs, model) >= 0.3)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates.
    Of such rows that share that id one stays; rows without an id all do."""
    groups = near_duplicates(docs, shingle_length=3, max_distance=2)
    firsts = groups.where("doc_id = component_id").groupBy("doc_id").agg(F.min("row_key").alias("_first"))
    stays = F.col("_first") == row_key(docs["doc_id"], docs["text"])
    unnamed = F.when(F.col("doc_id").isNull(), F.monotonically_increasing_id())
    kept = docs.join(firsts, "doc_id", "left").where(docs["doc_id"].isNull() | stays).withColumn("_unnamed", unnamed)
    return kept.dropDuplicates(["doc_id", "_unnamed"]).select(*docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without any passage of a benchmark item."""
    found = find_contamination(docs, read_table(spark, folder, "benchmark"), window=10)
    return _with_key(docs, found.where("contaminated").select("doc_id", "row_key"), "left_anti")


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document as often as the mix takes it: not at all, once or repeatedly."""
    mix = mix_sources(docs, weights=(5, 2, 1), max_repeats=3)
    copies = mix.where("copies > 0").groupBy("doc_id", "row_key").agg(F.max("copies").alias("_copies"))
    taken = _with_key(docs, copies, "inner")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), "_copies"))).select(*(docs[c] for c in docs.columns))


def assign_to_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Every document of the mix, with its shard and slot."""
    return assign_shards(docs, SHARDS, keep=[c for c in docs.columns if c != "doc_id"])


STAGES = [
    ("quality classifier", keep_good_documents),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", keep_uncontaminated),
    ("mixing sources to target weights", mix_by_weight),
    ("sharding", assign_to_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the table ``documents`` in ``folder``."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs

"""Each operator of this package applied to its whole table in a folder.

Every function takes the session and a folder of parquet tables
(``documents``, ``labels``, ``benchmark``, ``embeddings``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmart.llm import (
    caps, decontamination, likelihood, mixing, pseudonyms, quality, search, sharding, simhash, spans, token_counts,
    whitening,
)
from playmart.sources.scratch import materialize
from playmart.sources.tables import read_table

#: The session setting that holds the secret key of pseudonyms.
PSEUDONYM_KEY = "spark.playmart.pseudonymKey"
#: Four regions of two racks with two shards each.
SHARDS = sharding.even_tree(regions=4, racks=2, shards=2)


def count_section_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens in each line of every document, to plan budgets and context windows."""
    return token_counts.section_token_counts(read_table(spark, folder, "documents"))


def group_near_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle_length=3, max_distance=2)


def score_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under a subword model of the corpus."""
    return likelihood.score_documents(read_table(spark, folder, "documents"))


def hide_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with pseudonyms in place of personal values and secrets.

    Without a key in the session's settings a public one is used, which hides
    nothing from those who know this code; it serves trial runs."""
    key = spark.conf.get(PSEUDONYM_KEY, "public key for trial runs")
    return pseudonyms.pseudonymize(read_table(spark, folder, "documents"), key)


def group_near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each embedding belongs to."""
    return caps.near_vectors(read_table(spark, folder, "embeddings"), threshold=0.93)


def classify_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of each document, learned from the labelled ones."""
    docs = read_table(spark, folder, "documents")
    return quality.score_quality(docs, quality.train(docs, read_table(spark, folder, "labels")))


def place_in_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of each document, and its shard if there were one more."""
    placed = sharding.assign_shards(read_table(spark, folder, "documents"), SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def remove_repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the passages that an earlier document holds."""
    return spans.drop_repeated_spans(read_table(spark, folder, "documents"))


def mix_to_weights(spark: SparkSession, folder: str) -> DataFrame:
    """How often a training mix with weighted sources takes each document."""
    mix = mixing.mix_sources(read_table(spark, folder, "documents"), weights=(5, 2, 1), max_repeats=3)
    return mix.select("doc_id", "size", "source_size", "target", "taken", "copies", "source")


def find_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of benchmark items."""
    return decontamination.find_contamination(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), window=10
    )


def whiten_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings along their eight strongest principal components.

    Embeddings are first put on a grid of whole numbers, which makes sums
    exact. One row per embedding and component: ``whitened``, with the spread
    of the embedding's numbers around their means (``deviation``, in n-ths;
    NULL beyond a long), the component's share of the total variance
    (``explained``), and how far the whitened covariance is from the identity."""
    on_grid = F.transform("embedding", lambda x: F.floor(1024 * x.cast("double")) + 100_000)
    rows = read_table(spark, folder, "embeddings").where(whitening.usable(F.col("embedding"))).select("vec_id", on_grid.alias("vector"))
    model = whitening.fit_whitening(rows, components=8)
    whitened = materialize(whitening.whiten(rows, model), "whitened")
    n, sums, shares = (1, [], []) if model is None else (
        model.count, model.sums.astype(int).tolist(), (model.variances / (model.total_variance or 1)).tolist()
    )
    apart = F.zip_with("vector", F.array(*map(F.lit, sums)), lambda x, total: (n * x - total).cast("decimal(19,0)"))
    deviation = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda a, x: (a + x * x).cast("decimal(38,0)"))
    return whitened.select("vec_id", deviation.try_cast("long").alias("deviation"), F.posexplode("whitened")).select(
        "vec_id",
        (F.col("pos") + 1).alias("component"),
        F.lit(n).cast("long").alias("n"),
        "deviation",
        F.col("col").alias("whitened"),
        F.array(*map(F.lit, shares)).cast("array<double>")[F.col("pos")].alias("explained"),
        F.lit(whitening.identity_error(whitened)).alias("identity_error"),
    )


def search_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search.rank_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), k=50)

"""The stages on real tables: each keeps documents' columns and takes effect."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from playmart.llm.components import connected_components
from playmart.sources.tables import read_table


def test_stages_shrink_and_shard_the_corpus(spark, tables_dir):
    docs = read_table(spark, tables_dir, "documents")
    columns, rows = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:3]:
        docs = corpus_pipeline.materialize(stage(spark, docs, tables_dir), "stage")
        assert docs.columns == columns
        assert docs.count() == docs.select("doc_id").distinct().count() <= rows
        rows = docs.count()
    again = corpus_pipeline.keep_uncontaminated(spark, docs, tables_dir)
    assert again.count() == rows
    placed = corpus_pipeline.run(spark, tables_dir).toPandas()
    assert placed["shard"].between(0, 15).all() and not placed.duplicated(["shard", "slot"]).any()


# Made-up documents: a NULL id, text or source, blank texts, a repeated row, and
# an id given to a copy of another text and to a text of its own.
LONG = " ".join(f"the river passes town {i} before it turns to the sea" for i in range(40))
OWN = " ".join(f"my neighbour plants {i} rows of beans in spring" for i in range(40))
ODD = [
    (3, LONG, "web"), (5, LONG, "web"), (5, OWN, "web"), (5, OWN, "web"), (None, LONG, None),
    (7, None, "books"), (8, "", None), (9, " \t", "web"), (10, "word " * 50_000, "books"),
]


def odd_documents(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    for name in ("id", "row_key", "component_id", "first", "copies", "score"):  # names that stages use too
        docs = docs.withColumn(name, F.lit("kept"))
    return docs


def test_one_text_of_each_group_stays(spark, tables_dir):
    kept = corpus_pipeline.keep_one_of_each_group(spark, odd_documents(spark, ODD), tables_dir).collect()
    by_id = sorted((r.doc_id, r.text) for r in kept if r.doc_id is not None)
    assert [i for i, _ in by_id] == [3, 5, 7, 10] and by_id[1][1] == OWN
    assert [r.text for r in kept if r.doc_id is None] == [LONG]
    assert {r.row_key for r in kept} == {"kept"}


@pytest.mark.parametrize("rows", [ODD, []])
def test_stages_take_odd_rows_and_empty_tables(spark, tables_dir, rows):
    docs = odd_documents(spark, rows)
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, tables_dir)
        assert result.count() <= 3 * len(rows), name
        assert stage is corpus_pipeline.assign_to_shards or result.columns == docs.columns, name


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(100, 160)]
    links = [*chain, (5, 9), (9, 7), (1, 9), (3, 3), (None, 4), (200, 201), (201, 200)]
    found = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 100 for i in range(101, 161)}, 5: 1, 7: 1, 9: 1, 201: 200}

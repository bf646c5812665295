"""The stages of the corpus pipeline, one after the other, over documents with odd rows among them."""

from pyspark.sql import functions as F

import corpus_pipeline
from atelier.llm.shared import keep


def test_stages_keep_columns_and_take_effect(spark, tiny_dir):
    given = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    good = given.join(spark.read.parquet(f"{tiny_dir}/labels.parquet").where("quality = 1"), "doc_id", "left_semi")
    # made up: a copy with an address added, a null, an empty and a repeated row
    first = good.where(F.length("text") > 1000).orderBy("doc_id").limit(1)
    copy = first.withColumn("doc_id", F.lit(900_001).cast("long"))
    mail = first.withColumn("doc_id", F.lit(-1).cast("long")).withColumn("text", F.concat(F.lit("write to someone@host.example now. "), "text"))
    odd = spark.createDataFrame([(900_002, None), (900_003, "")], "doc_id long, text string")
    docs = given.unionByName(copy).unionByName(mail).unionByName(copy).unionByName(odd, allowMissingColumns=True)
    docs = keep(docs.withColumns({"kept": F.lit("mine"), "found": F.lit(7), "n_words": F.lit("x")}), "test-documents")

    before = {r.doc_id for r in docs.collect()}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = keep(stage(spark, docs, tiny_dir), "test-stage")
        rows = docs.collect()
        assert docs.columns == [*given.columns, "kept", "found", "n_words"], name
        assert {(r.kept, r.found, r.n_words) for r in rows} == {("mine", 7, "x")}, name
        ids = {r.doc_id for r in rows}
        assert ids and ids <= before, name
        before = ids
        if name == "quality rules":
            assert {-1, 900_001} <= ids and not {900_002, 900_003} & ids
        if name == "near duplicates":
            assert -1 in ids and 900_001 not in ids
    text = next(r.text for r in rows if r.doc_id == -1)
    assert text.startswith("write to [email] now. ")
    assert all(r.n_chars == len(r.text) for r in rows)
    pieces = corpus_pipeline.STAGES[-1][1](spark, docs, tiny_dir).collect()
    assert {r.doc_id for r in pieces} == ids and all(r.offset + r.length <= 2048 for r in pieces)


def test_stages_take_an_empty_table(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet").where("false")
    for name, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, tiny_dir).isEmpty(), name

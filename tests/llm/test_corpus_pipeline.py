"""The stages in a row: what each keeps and what it drops."""

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_on_documents(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    columns, before = docs.columns, docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, before, small_dir).persist()
        assert after.columns == columns and after.dtypes == docs.dtypes, name
        lost = before.join(after, "doc_id", "left_anti").join(labels, "doc_id")
        if name == "quality classifier":
            assert lost.filter("quality = 1").count() == 0
        if name == "toxicity":
            assert lost.filter("toxic = 0").count() == 0
        if name == "near-duplicates":
            assert after.select("text").distinct().count() == after.count() < before.count()
        if name == "repeated passages":
            assert after.count() == before.count()
            assert after.agg(F.sum("n_chars")).first()[0] < before.agg(F.sum(F.length("text"))).first()[0]
        before = after
    packed = corpus_pipeline.STAGES[-1][1](spark, before, small_dir)
    assert packed.select("doc_id").distinct().count() == before.count()
    spark.catalog.clearCache()


def test_repeated_rows_are_not_multiplied(spark, small_dir):
    text = "".join(map(str, range(100)))
    docs = spark.createDataFrame([(1, text, "en", 190), (1, text, "en", 190), (None, "short", "de", 5)], "doc_id long, text string, lang string, n_chars long")
    rows = corpus_pipeline.documents_without_repeats(spark, docs, small_dir).collect()
    assert sorted(map(tuple, rows), key=repr) == sorted([(1, text, "en", 190), (1, "", "en", 0), (None, "short", "de", 5)], key=repr)


def test_every_stage_handles_odd_rows(spark, small_dir, tmp_path):
    """Missing and repeated ids, equal rows, nulls, a long text and columns named like those of the operators."""
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(40)
    story = docs.orderBy("doc_id").first()
    odd = [(None, story.text, "en", None, None), (None, None, None, "s", 0), (7, "", "en", "s", 0), (7, "", "en", "s", 0), (8, story.text * 200, "en", "s", 9)]
    extra = {c: F.lit(c) for c in ("kept", "n_removed", "n_spans", "node", "component_id", "label", "toxic", "score", "piece")}
    rows = docs.unionByName(spark.createDataFrame(odd, docs.schema)).withColumns(extra)
    rows.write.parquet(str(tmp_path / "docs"))
    stored = spark.read.parquet(str(tmp_path / "docs"))
    for name, stage in corpus_pipeline.STAGES:
        after = stage(spark, stored, small_dir)
        found = after.collect()
        assert 0 < len(found) and stage(spark, stored.limit(0), small_dir).count() == 0, name
        if name != "packing":
            assert after.columns == stored.columns and {r.kept for r in found} == {"kept"}, name
        if name == "near-duplicates":
            assert len([r for r in found if not r.text]) == 1 and len([r for r in found if r.text == story.text]) == 1

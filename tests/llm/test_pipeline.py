"""Every stage of the corpus pipeline on a small table: what it may change, and that its decisions take effect."""

import corpus_pipeline
from inspectlake.llm import decontaminate, secret_scan, similar_texts


def test_stages(spark, data_root):
    folder = f"{data_root}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    spoiled = spark.createDataFrame([(10**6, None), (10**6 + 1, ""), (10**6 + 2, "two words")], "doc_id long, text string")
    docs = docs.unionByName(spoiled, allowMissingColumns=True)
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, docs = docs, stage(spark, docs, folder).checkpoint()
        kept[name] = before, docs
        assert docs.columns == before.columns and docs.count() == docs.select("doc_id").distinct().count() > 0
        assert docs.join(before, "doc_id", "left_anti").isEmpty()
    before, after = kept["near duplicates"]
    groups = similar_texts.similar_groups(before).select("component_id").distinct().count()
    assert after.count() == groups < before.count()
    _, after = kept["benchmark decontamination"]
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    assert decontaminate.contamination(after, benchmark).where("contaminated").isEmpty()
    before, after = kept["secret scan"]
    assert after.count() == before.count()
    assert not any(secret_scan.find_secrets(r.text) for r in after.collect())
    (_, pack) = corpus_pipeline.STAGES[-1]
    packed = pack(spark, docs, folder)
    assert packed.select("doc_id").distinct().count() == docs.count()

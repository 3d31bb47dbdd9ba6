"""The corpus stages take effect one after the other."""

import corpus_pipeline
from ledgerline.sources.tables import read_table


def test_stages_keep_the_columns_and_drop_what_they_should(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    columns, left = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES[2:4]:
        docs = stage(spark, docs, sf001)
        assert docs.columns == columns, name
        left.append(docs.count())
    assert left[0] > left[1] > left[2] > 0
    assert docs.groupBy("text").count().where("count > 1").count() == 0


def test_run_packs_what_stays(spark, sf001):
    packed = corpus_pipeline.run(spark, sf001)
    assert 0 < packed.select("doc_id").distinct().count() < read_table(spark, sf001, "documents").count()
    assert packed.groupBy("sequence_id").sum("length").where("`sum(length)` > 4096").count() == 0

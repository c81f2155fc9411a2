"""The corpus pipeline on a small document table."""

import corpus_pipeline
from shiftflow.session import stage
from shiftflow.sources.tables import read_table


def test_stages_keep_columns_and_take_effect(spark, sf001):
    docs = read_table(spark, sf001, "documents")
    sizes = [docs.count()]
    for name, apply in corpus_pipeline.STAGES[:-1]:
        after = apply(spark, docs, sf001)
        assert after.columns == docs.columns, name
        docs = stage(after, "tested")
        sizes.append(docs.count())
    assert sizes[0] > sizes[1] > sizes[2] > sizes[3] == sizes[4] > sizes[0] / 2


def test_run_encodes_what_is_left(spark, sf001):
    encoded = corpus_pipeline.run(spark, sf001)
    assert encoded.where("not exact").count() == 0
    assert encoded.where("n_tokens > 0").count() > 500

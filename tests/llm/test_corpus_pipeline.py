"""The stages one after the other, on the smallest tables and on tables with odd rows."""

import pytest

import corpus_pipeline


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_stages_keep_clean_documents(spark, request, folder, tmp_path):
    folder = request.getfixturevalue(folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, rows = docs.columns, [docs.count()]
    for number, (name, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{number}")
        docs = spark.read.parquet(f"{tmp_path}/{number}")
        rows.append(docs.count())
        if name != "packing":
            assert docs.columns == columns
    assert rows[0] > rows[1] == rows[2] > rows[3] > rows[4] > 0.5 * rows[0]
    assert docs.filter("start = 0").count() == rows[4]


def test_stages_take_empty_tables(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_dir).count() == 0

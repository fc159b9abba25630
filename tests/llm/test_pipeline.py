import os
import random

import corpus
import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up tables: documents with copies, toxic words and a benchmark passage."""
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "xx", "s", len(t or "")) for i, t in corpus.documents(n=60)]
    rows += [(100 + i, f"{' '.join(corpus.words(random.Random(i), 40))} zorgblatt zorgblatts", "xx", "s", 1) for i in range(20)]
    leaked = " ".join(f"quiz{i}" for i in range(20))
    rows += [(200, f"start {leaked} end", "xx", "s", 9), (None, None, None, None, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    documents.write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i >= 100)) for i in [*range(60), *range(100, 120)]], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{path}/labels.parquet")
    spark.createDataFrame([(1, leaked)], "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
    return path


def test_each_stage_keeps_clean_documents(spark, folder, scratch):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns, left = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(os.path.join(scratch, name))
        docs = spark.read.parquet(os.path.join(scratch, name))
        assert docs.columns == columns or name == "encoding"
        left.append({r["doc_id"] for r in docs.select("doc_id").collect()})
    toxic, near, cut, clean, encoded = left
    assert not toxic & set(range(100, 120)) and toxic >= {None, 200, *range(60)}
    assert near < toxic and 7 not in near and 3 in near
    assert cut <= near and 200 in cut
    assert clean == cut - {200} and encoded == clean


def test_no_documents(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, folder).count() == 0

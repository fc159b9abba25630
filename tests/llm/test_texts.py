import pyarrow as pa

from feeledger.llm import texts


def batch_sizes(docs):
    """Bytes of text in the batch that each row came to Python with."""
    sized = texts.annotate(docs, lambda c: [pa.array([c.buffers()[2].size] * len(c))], "size long", keep=["id"])
    return [r["size"] for r in sized.collect()]


def test_long_texts_come_in_small_batches(spark):
    docs = spark.range(0, 300, 1, 1).selectExpr("id", "repeat('x', 100000) AS text")
    spark.conf.unset(texts.BATCH_SETTING)
    sizes = batch_sizes(docs)
    assert len(sizes) == 300 and max(sizes) <= texts.BATCH_BYTES + 100_000


def test_a_limit_of_the_session_stays(spark):
    docs = spark.range(0, 100, 1, 1).selectExpr("id", "repeat('x', 100000) AS text")
    spark.conf.set(texts.BATCH_SETTING, "1000000")
    try:
        assert max(batch_sizes(docs)) <= 1_100_000
        assert spark.conf.get(texts.BATCH_SETTING) == "1000000"
    finally:
        spark.conf.unset(texts.BATCH_SETTING)

from collections import Counter

import pytest

from feeledger.llm import sharding


def test_table_is_even_and_stable():
    shards = [f"s{i}" for i in range(20)]
    table = sharding.fill_table(shards, 10_007)
    sizes = Counter(table).values()
    assert max(sizes) - min(sizes) <= 1
    fewer = sharding.fill_table(shards[:-1], 10_007)
    moved = sum(a != b for a, b in zip(table, fewer) if a != 19)
    assert moved < 0.1 * len(table)


@pytest.mark.parametrize("shards, slots", [([], 7), (["a", "a"], 7), (["a"], 8), (["a", "b", "c"], 2)])
def test_impossible_tables_are_refused(shards, slots):
    with pytest.raises(ValueError):
        sharding.fill_table(shards, slots)


def test_every_row_gets_its_slots_shard(spark, docs, no_docs):
    shards = ["a", "b", "c"]
    with_nulls = docs.unionByName(spark.createDataFrame([(None, None, None)] * 2, docs.schema))
    rows = sharding.assign_shards(with_nulls, ["doc_id"], shards, 101).collect()
    table = sharding.fill_table(shards, 101)
    assert len(rows) == with_nulls.count()
    assert all(shards[table[r["slot"]]] == r["shard"] for r in rows)
    assert len({r["shard"] for r in rows if r["row"]["doc_id"] is None}) == 1
    assert sharding.assign_shards(no_docs, ["doc_id"]).count() == 0

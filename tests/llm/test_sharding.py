"""Shuffled shards hold every row once, in equal numbers, in an order that reruns repeat."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pyarrow.dataset as ds
import pytest

from candor.llm import sharding

SCHEMA = "doc_id long, text string, bucket string, slot string"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, f"text {i} " * (i % 7), "own", "old") for i in range(997)]
    rows += [(None, None, None, None), (3, "", "", ""), (3, "", "", ""), (5, "é" * 50_000, "long", "old")]
    return spark.createDataFrame(rows, SCHEMA)


def test_every_row_has_one_place(docs):
    out = sharding.write_shards(docs, 7, bucket_bytes=9_000)
    rows = out.collect()
    assert Counter((r.doc_id, r.text, r.bucket) for r in rows) == Counter((r.doc_id, r.text, r.bucket) for r in docs.collect())
    shards = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(7)}
    assert all(slots == list(range(len(slots))) for slots in shards.values())
    assert max(map(len, shards.values())) - min(map(len, shards.values())) <= 1


def test_reruns_agree_and_seeds_differ(docs):
    def places(seed):
        return sorted((r.doc_id or -1, r.text or "", r.shard, r.slot) for r in sharding.write_shards(docs.repartition(5), 4, seed, bucket_bytes=9_000).collect())

    assert places(1) == places(1) != places(2)


def test_files_hold_slots_in_order(docs, scratch):
    sharding.write_shards(docs, 3, bucket_bytes=20_000, folder=f"{scratch}/shards")
    for shard in range(3):
        for fragment in ds.dataset(f"{scratch}/shards/shard={shard}").get_fragments():
            slots = fragment.to_table()["slot"].to_pylist()
            assert slots == sorted(slots)


def test_all_orders_of_a_bucket_are_equally_likely():
    seen = Counter(tuple(sharding.shuffle_order(3, seed, 0)) for seed in range(6000))
    assert len(seen) == 6 and all(abs(n - 1000) < 150 for n in seen.values())


def test_neighbours_are_parted(spark):
    places = [(r.doc_id, r.shard) for r in sharding.write_shards(spark.range(4000).selectExpr("id as doc_id", "string(id) text"), 4).collect()]
    shard = np.array([s for _, s in sorted(places)])
    assert abs(np.mean(shard[1:] == shard[:-1]) - 0.25) < 0.04


def test_no_rows(docs):
    assert sharding.write_shards(docs.filter("false"), 4).collect() == []

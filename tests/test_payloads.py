"""JSON outputs checked against plain-Python versions over whole tables."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest

from candor.plans import batch


def _brute_entries(root: str) -> dict:
    """Reply entries by (response_id, pos), decoded with Python's json module."""
    out = {}
    replies = pq.read_table(f"{root}/rec_responses.parquet").to_pylist()
    for r in replies:
        if r["http_status"] != 200:
            continue
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(body, dict) or not isinstance(body.get("recommended_users"), list):
            continue
        for pos, entry in enumerate(body["recommended_users"], start=1):
            out[(r["response_id"], pos)] = entry
    return out


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_reply_entries_match_python_decoding(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    got = {(r["response_id"], r["pos"]): json.loads(r["entry"]) for r in batch.response_entries(spark, root).collect()}
    assert got == _brute_entries(root)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_messages_and_requests_parse_to_their_rows(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    recs = {(r["job_global_id"], r["candidate_id"]): r for r in batch.recommendations(spark, root).collect()}
    messages = batch.message_payloads(spark, root).collect()
    assert len(messages) == len(recs)
    for m in messages:
        r = recs[(m["job_global_id"], m["candidate_id"])]
        assert json.loads(m["payload"]) == {"candidate_ids": r["candidate_id"], "job_global_id": r["job_global_id"],
                                            "sent_by": r["sent_by"], "name": r["name"], "cc": r["cc"]}
    sets = {r["job_global_id"]: r["excluded_ids"] for r in batch.exclusion_sets(spark, root).collect()}
    requests = {r["job_global_id"]: json.loads(r["request"]) for r in batch.recommend_requests(spark, root).collect()}
    assert set(requests) == set(sets)
    for key, req in requests.items():
        assert req == {"global_id": key, "exclude_global_ids": sets[key], "limit": 100, "similar": False,
                       "version": "v1.2", "minimum_topk": 100, "nationality": ["Malaysian", ""]}

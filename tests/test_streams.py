"""Streaming jobs: results equal the batch jobs whatever the arrival order, and replays add nothing."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
from builders import rows

from candor.plans import batch, maintenance
from candor.session import work_dir
from candor.streaming import jobs as streams
from candor.streaming.partials import PartialTable


def _split_copy(src_root: str, dst_root: str, table: str, parts: int) -> None:
    """Copy a table as ``parts`` files in reverse row order, so late rows arrive first."""
    data = pq.read_table(f"{src_root}/{table}.parquet")
    os.makedirs(f"{dst_root}/{table}.parquet")
    n = data.num_rows
    step = max(1, -(-n // parts))
    for k, start in enumerate(range(0, n, step)[::-1]):
        pq.write_table(data.slice(start, step), f"{dst_root}/{table}.parquet/part-{k:03d}.parquet")


def _copy_inputs(data_dir: str, scratch: str, split: str, parts: int) -> str:
    src = f"{data_dir}/sf0.001"
    for name in ["jobs", "users", "job_applications", "candidate_recs", "staff_emails", "match_scores",
                 "sheet_docs", "rec_responses"]:
        if name == split:
            _split_copy(src, scratch, name, parts)
        else:
            shutil.copy(f"{src}/{name}.parquet", f"{scratch}/{name}.parquet")
    return scratch


def test_ledger_streams_equal_batch(spark, scratch, data_dir):
    root = _copy_inputs(data_dir, scratch, "candidate_recs", 5)
    spark.conf.set("spark.sql.streaming.fileSource.log.compactInterval", "3")
    cols = ["job_id", "candidate_id", "first_recommended_at", "last_recommended_at", "n_rows", "n_dates"]
    expected = rows(maintenance.ledger_compaction(spark, root), *cols)
    assert rows(streams.ledger_stream_compaction(spark, root), *cols) == expected
    daily = rows(batch.daily_recommendations(spark, root), "recommend_at", "n_rows", "n_postings")
    assert rows(streams.daily_stream_counts(spark, root), "recommend_at", "n_rows", "n_postings") == daily
    # A second start finds every file committed and every batch written: nothing changes.
    assert rows(streams.ledger_stream_compaction(spark, root), *cols) == expected


def test_ledger_stream_in_many_batches_with_snapshots(spark, scratch, data_dir):
    root = _copy_inputs(data_dir, scratch, "candidate_recs", 7)
    cols = ["job_id", "candidate_id", "first_recommended_at", "last_recommended_at", "n_rows", "n_dates"]
    expected = rows(maintenance.ledger_compaction(spark, root), *cols)
    got = streams.compacted_pairs(spark, root, files_per_trigger=1, fold_every=3)
    assert rows(got, *cols) == expected
    state = PartialTable(spark, work_dir(spark, "ledger_stream_pairs", root), streams.PAIR_SCHEMA, streams.fold_pairs)
    assert state.snapshots.keys() == ["000000000002", "000000000005"]
    assert len(state.partials.keys()) == 7


def test_sheet_and_reply_streams_equal_batch(spark, scratch, data_dir):
    root = _copy_inputs(data_dir, scratch, "sheet_docs", 3)
    cols = ["job_global_id", "first_doc_id", "first_row_no", "sent_by", "name", "cc"]
    assert rows(streams.sheet_stream_config(spark, root), *cols) == rows(batch.sheet_job_config(spark, root), *cols)

"""Standing lists of recommendations don't depend on how scores arrive, and a restart reads only new scores."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from builders import HEADER, T0, rows, sheet, write_tables

from candor.plans import batch
from candor.streaming.live import LiveRecommendations

COLUMNS = ["job_global_id", "candidate_id", "rec_rank", "score"]


def _land(root: str, name: str, scores: list[tuple]) -> None:
    columns = zip(*scores, strict=True)
    kinds = {"job_global_id": pa.string(), "candidate_id": pa.string(), "score": pa.int64(), "version": pa.string()}
    pq.write_table(pa.table({key: pa.array(column, kind) for (key, kind), column in zip(kinds.items(), columns, strict=True)}),
                   f"{root}/match_scores.parquet/{name}.parquet")


def _inputs(spark, root: str) -> str:
    """Two known postings; u0 is staff, u1 has applied to j1, u2 was sent for j2, u3 has no allowed nationality."""
    return write_tables(
        spark, root, jobs=[(1, "j1", "t", T0), (2, "j2", "t", T0), (3, "j3", "t", T0)],
        users=[(i, f"u{i}", "Other" if i == 3 else "Malaysian", T0) for i in range(12)],
        job_applications=[(1, 1, 1, "applied", T0)], candidate_recs=[("j2", T0.date(), '"u2"')], staff_emails=[("u0", "a@b.example")],
        sheet_docs=[(1, T0, sheet([HEADER, ["j1", "s", "n", ""], ["j2", "s", "n", ""], ["gone", "s", "n", ""]]))])


def _scores(seed: int) -> list[tuple]:
    """Scores made up for the test, with ties, repeats, nulls, other versions and unknown people."""
    draw = random.Random(seed)
    return [(draw.choice(["j1", "j2", "j3", "gone", None]), draw.choice([f"u{i}" for i in range(14)] + [None]), draw.choice([None, 1, 2, 3, 4, 5]),
             draw.choice(["v1.2", "v1.2", "v1.2", "v1.1", None])) for _ in range(240)]


@pytest.mark.parametrize("seed", [1, 2])
def test_lists_equal_the_batch_result_after_every_landing(spark, scratch, seed):
    root, scores = _inputs(spark, f"{scratch}/in"), _scores(seed)
    live = LiveRecommendations(spark, root, f"{scratch}/state", limit=4)
    for part in range(3):
        _land(root, f"a{2 * part}", scores[part * 80:part * 80 + 50])
        _land(root, f"a{2 * part + 1}", scores[part * 80 + 50:part * 80 + 80])
        live.update(files_per_trigger=1 if part else None)
        best = batch.recommendations_for(batch.RunInputs(spark, root), limit=4)
        assert rows(live.current(), *COLUMNS) == rows(best, *COLUMNS)
    assert {r[0] for r in rows(live.current(), *COLUMNS)} == {"j1", "j2"}


def test_restart_reads_only_new_scores(spark, scratch):
    root = _inputs(spark, f"{scratch}/in")
    _land(root, "first", [("j1", "u5", 1, "v1.2"), ("j1", "u6", 7, "v1.2")])
    LiveRecommendations(spark, root, f"{scratch}/state").update()
    _land(root, "second", [("j1", "u5", 9, "v1.2"), ("j1", "u6", 2, "v1.2")])
    again = LiveRecommendations(spark, root, f"{scratch}/state")
    again.update()
    again.update()
    newest = again.lists.partials.read(again.lists.partials.keys()[-1])
    assert rows(newest, "candidate_id", "score") == [("u5", 9), ("u6", 2)]
    assert rows(again.current(), *COLUMNS) == [("j1", "u5", 1, 9), ("j1", "u6", 2, 7)]


def test_batch_stopped_before_its_lists_were_stored(spark, scratch):
    """The scores of a batch are stored but not yet folded into the lists; its replay completes them."""
    live = LiveRecommendations(spark, _inputs(spark, f"{scratch}/in"), f"{scratch}/state")
    scores = spark.createDataFrame([("j1", "u5", 3)], live.lists.schema)
    live.lists.partials.write(scores, f"{0:012d}")
    live.lists.write_batch(scores, 0)
    live.lists.write_batch(scores, 0)
    assert rows(live.current(), *COLUMNS) == [("j1", "u5", 1, 3)]
    assert live.lists.snapshots.keys() == [f"{0:012d}"]

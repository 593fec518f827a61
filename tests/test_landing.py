"""The order in which applications, postings and people land doesn't change where applications end up."""

from __future__ import annotations

import itertools

import pytest
from builders import T0, rows, write_tables

from candor.streaming.landing import ApplicationLanding

COLUMNS = ["id", "job_global_id", "candidate_id", "waiting_for"]


@pytest.mark.parametrize("order", list(itertools.permutations(["job_applications", "jobs", "users"]))[::2])
def test_order_of_landing_does_not_matter(spark, scratch, order):
    applications = [(1, 1, 1, "applied", T0), (1, 1, 1, "applied", T0), (2, 1, 9, "applied", T0), (3, 8, 1, "applied", T0), (4, 8, 9, "applied", T0),
                    (5, 1, 2, "applied", T0)]
    root = write_tables(spark, f"{scratch}/in", job_applications=applications, jobs=[(1, "j1", "t", T0)], users=[(1, "u1", "", T0), (2, None, "", T0)])
    landing = ApplicationLanding(spark, root, f"{scratch}/state")
    for name in order:
        landing.land(name)
        landing.settle()
    expected = [(1, "j1", "u1", None), (2, "j1", None, "user"), (3, None, "u1", "job"), (4, None, None, "both"), (5, "j1", None, None)]
    assert rows(landing.current(), *COLUMNS) == expected
    landing.land(order[0])
    landing.settle()
    assert rows(landing.current(), *COLUMNS) == expected

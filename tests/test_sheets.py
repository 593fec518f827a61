"""Sheet ingestion: header binding, short and blank rows, repeated keys, rejects."""

from __future__ import annotations

import json

from builders import HEADER, T0, rows, sheet, write_tables

from candor.functions.json_ids import decode_json_id
from candor.plans import batch

# Addresses, names and posting keys below are made up for the tests.


def _docs(spark, scratch, *bodies):
    docs = [(i + 1, T0, b) for i, b in enumerate(bodies)]
    jobs = [(1, "j1", "t", T0), (2, "j2", "t", T0)]
    return write_tables(spark, scratch, sheet_docs=docs, jobs=jobs)


def test_reordered_and_repeated_headers_bind_first_by_name(spark, scratch):
    body = sheet([["name", "x", "global_id", "additional_cc", "sent_by", "name"],
                  ["Amy", "junk", "j1", "c@example.com", "s@example.com", "ignored"]])
    root = _docs(spark, scratch, body)
    got = rows(batch.sheet_header_bind(spark, root), "global_id", "sent_by", "name", "additional_cc")
    assert got == [("j1", "s@example.com", "Amy", "c@example.com")]


def test_short_row_reads_missing_cells_as_blank_and_keyless_row_is_rejected(spark, scratch):
    body = sheet([HEADER, ["j1", "amy@example.com"], [], ["j2", "b", "Bo", "x@example.com, y@example.com"]])
    root = _docs(spark, scratch, body)
    cfg = {r["job_global_id"]: r for r in batch.sheet_job_config(spark, root).collect()}
    assert (cfg["j1"]["sent_by"], cfg["j1"]["name"], cfg["j1"]["cc"]) == ("amy@example.com", "", "")
    assert cfg["j2"]["cc"] == "x@example.com, y@example.com"
    assert rows(batch.sheet_rejects(spark, root), "doc_id", "row_no", "reason") == [(1, 2, "no_key")]
    grid = rows(batch.sheet_grid_rows(spark, root), "row_no", "cells")
    assert grid[1] == (2, [])


def test_repeated_key_takes_last_row_and_first_position(spark, scratch):
    body = sheet([HEADER, ["j1", "a", "n", "c"], ["j2", "b"], ["j1", "z"]])
    root = _docs(spark, scratch, body)
    got = rows(batch.sheet_job_config(spark, root), "job_global_id", "first_row_no", "sent_by", "name", "cc")
    assert got == [("j1", 1, "z", "", ""), ("j2", 2, "b", "", "")]
    changes = rows(batch.sheet_routing_changes(spark, root), "job_global_id", "n_rows", "n_variants", "sent_by")
    assert changes == [("j1", 2, 2, "z")]


def test_keys_repeat_across_documents_in_doc_order(spark, scratch):
    first = sheet([HEADER, ["j1", "old"], ["j2", "b"]])
    second = sheet([HEADER, ["j1", "new"]])
    root = _docs(spark, scratch, first, second)
    got = rows(batch.sheet_job_config(spark, root), "job_global_id", "first_doc_id", "first_row_no", "sent_by")
    assert got == [("j1", 1, 1, "new"), ("j2", 1, 2, "b")]
    hist = rows(batch.sheet_request_history(spark, root), "job_global_id", "n_docs", "n_rows")
    assert hist == [("j1", 2, 2), ("j2", 1, 1)]


def test_document_rejects_name_the_reason_and_first_missing_header(spark, scratch):
    missing = sheet([["global_id", "sent_by", "Name", "cc"], ["j1", "a"]])
    no_values = json.dumps({"range": "Jobs!A1:D1"})
    not_json = "<html>quota exceeded</html>"
    header_only = sheet([HEADER])
    root = _docs(spark, scratch, missing, no_values, not_json, header_only, sheet([]), "[1, 2]")
    got = rows(batch.sheet_rejects(spark, root), "doc_id", "reason", "missing")
    assert got == [(1, "missing_header", "name"), (2, "no_grid", None), (3, "no_grid", None),
                   (5, "no_grid", None), (6, "no_grid", None)]
    assert batch.sheet_job_config(spark, root).count() == 0


def test_keys_are_verbatim_and_unknown_keys_report_near_matches(spark, scratch):
    body = sheet([HEADER, [" j1", "a"], ["J1", "b"], ["j1", "c"], ["", "d"], ["o'x", "e"]])
    root = _docs(spark, scratch, body)
    keys = rows(batch.sheet_job_config(spark, root), "job_global_id")
    assert keys == [("",), (" j1",), ("J1",), ("j1",), ("o'x",)]
    unknown = rows(batch.unknown_job_requests(spark, root), "job_global_id", "n_rows", "trimmed_match", "casefold_match")
    assert unknown == [("", 1, False, False), (" j1", 1, True, True), ("J1", 1, False, True), ("o'x", 1, False, False)]


def test_escaped_non_ascii_cells_decode(spark, scratch):
    body = '{"values": [["global_id", "sent_by", "name", "additional_cc"], ["j1", "s", "Yana \\ud83c\\udf1f \\u00e9", ""]]}'
    root = _docs(spark, scratch, body)
    assert batch.sheet_job_config(spark, root).collect()[0]["name"] == "Yana \U0001f31f é"


def test_text_after_a_json_value_is_refused(spark):
    # Made-up malformed replies and IDs.
    cases = {'"u1"': "u1", ' 12 ': "12", '"u1" x': None, "1,2": None, "1],[2": None, "": None, '{"a": 1} {}': None, None: None}
    df = spark.createDataFrame([(k, v) for k, v in cases.items()], "text string, expected string")
    assert df.select(decode_json_id("text").alias("id"), "expected").filter("not (id <=> expected)").isEmpty()

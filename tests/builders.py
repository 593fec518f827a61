"""Small input folders built by the tests, one Parquet dataset per table.

Every table is written with its full schema; tables a case does not mention are written empty.
"""

from __future__ import annotations

import datetime as dt
import json
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import SparkSession

SCHEMAS = {
    "jobs": "id bigint, global_id string, title string, posted_at timestamp_ntz",
    "users": "id bigint, global_id string, nationality string, created_at timestamp_ntz",
    "job_applications": "id bigint, job_id bigint, user_id bigint, status string, created_at timestamp_ntz",
    "candidate_recs": "job_id string, recommend_at date, candidate_id string",
    "staff_emails": "user_global_id string, email string",
    "match_scores": "job_global_id string, candidate_id string, score bigint, version string",
    "sheet_docs": "doc_id bigint, fetched_at timestamp_ntz, body string",
    "rec_responses": ("response_id bigint, doc_id bigint, job_global_id string, http_status int, "
                      "received_at timestamp_ntz, body string"),
}

T0 = dt.datetime(2024, 1, 1, 9, 0, 0)


def sheet(values, **extra) -> str:
    """A sheet document body as the spreadsheet service returns it."""
    body = {"range": "Jobs!A1:D9", "majorDimension": "ROWS"}
    body.update(extra)
    if values is not None:
        body["values"] = values
    return json.dumps(body)


HEADER = ["global_id", "sent_by", "name", "additional_cc"]


_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "date": pa.date32(),
          "timestamp_ntz": pa.timestamp("us")}


def _arrow_schema(schema: str) -> pa.Schema:
    fields = [part.strip().split(" ") for part in schema.split(",")]
    return pa.schema([(name, _ARROW[kind]) for name, kind in fields])


def write_tables(spark: SparkSession, root: str, **tables) -> str:
    """Write each table (a list of tuples in schema order) as ``root/<name>.parquet/part-0.parquet``;
    tables not given are written empty."""
    for name, schema in SCHEMAS.items():
        arrow = _arrow_schema(schema)
        data = tables.get(name, [])
        columns = list(zip(*data)) if data else [[] for _ in arrow]
        table = pa.table([pa.array(list(c), type=f.type) for c, f in zip(columns, arrow)], schema=arrow)
        os.makedirs(f"{root}/{name}.parquet")
        pq.write_table(table, f"{root}/{name}.parquet/part-0.parquet")
    return root


def rows(df, *cols):
    """Collected rows of ``df`` as sorted tuples of the given columns."""
    def key(t):
        return tuple((True, 0) if v is None else (False, v) for v in t)

    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=key)

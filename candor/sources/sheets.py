"""Landed request sheets: grid split, header binding, rejects and the per-posting job config.

A sheet document is the spreadsheet service's reply, ``{"range", "majorDimension", "values"}``,
where ``values`` is a ragged list of rows of strings, header first. Headers bind by exact name (the
first occurrence wins, extra columns are ignored); short rows read their missing trailing cells as
''; a repeated posting key keeps its last row's routing fields and its first row's position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candor.functions.json_ids import parse_json_text, variant_type

# Header names a sheet must carry; the order is also the order in which a missing one is reported.
REQUIRED_HEADERS = ["global_id", "sent_by", "name", "additional_cc"]


def parse_documents(docs: DataFrame) -> DataFrame:
    """One row per document with its grid checks.

    Columns: doc_id, fetched_at, grid (array<array<string>> or NULL), reason ('no_grid',
    'missing_header' or NULL), missing (first missing header name), and pos_<name>, the 1-based
    header position of each required name (0 when absent).
    """
    v = parse_json_text("body")
    values = F.when(variant_type(v) == "OBJECT",
                    F.try_variant_get(v, "$.values", "array<array<string>>"))
    # As a generated row, the grid is parsed once. Spark would copy a plain expression into every filter that reads it.
    parsed = docs.select("doc_id", "fetched_at", F.explode(F.array(values)).alias("grid"))
    grid = F.col("grid")
    has_grid = F.coalesce(grid.isNotNull() & (F.size(grid) > 0) & grid[0].isNotNull(), F.lit(False))
    header = F.when(has_grid, grid[0])
    positions = [F.coalesce(F.array_position(header, F.lit(n)), F.lit(0)).alias(f"pos_{n}") for n in REQUIRED_HEADERS]
    parsed = parsed.select("doc_id", "fetched_at", "grid", has_grid.alias("has_grid"), *positions)
    missing = F.coalesce(*[F.when(F.col(f"pos_{n}") == 0, F.lit(n)) for n in REQUIRED_HEADERS])
    return parsed.select(
        "doc_id", "fetched_at", "grid", *[f"pos_{n}" for n in REQUIRED_HEADERS],
        F.when(~F.col("has_grid"), F.lit("no_grid")).when(missing.isNotNull(), F.lit("missing_header"))
        .alias("reason"),
        F.when(F.col("has_grid"), missing).alias("missing"),
    )


def grid_rows(parsed: DataFrame) -> DataFrame:
    """Data rows of every document that has a grid: doc_id, row_no (from 1), header, cells."""
    with_grid = parsed.filter(F.col("reason").isNull() | (F.col("reason") == "missing_header"))
    rows = with_grid.select(
        "doc_id", "fetched_at", *[f"pos_{n}" for n in REQUIRED_HEADERS], "reason",
        F.col("grid")[0].alias("header"),
        F.posexplode(F.slice("grid", 2, F.size("grid") - 1)).alias("pos", "cells"),
    )
    return rows.select("doc_id", "fetched_at", *[f"pos_{n}" for n in REQUIRED_HEADERS], "reason", "header",
                       "cells", (F.col("pos") + 1).cast("bigint").alias("row_no"))


def sheet_grid_rows(docs: DataFrame) -> DataFrame:
    return grid_rows(parse_documents(docs)).select("doc_id", "row_no", "header", "cells")


def bound_rows(parsed: DataFrame) -> DataFrame:
    """Rows of valid documents with the four required cells bound by header position.

    A cell past the end of its row is NULL. Also keeps fetched_at and ``has_key`` (the row is long
    enough to hold its global_id cell).
    """
    rows = grid_rows(parsed).filter(F.col("reason").isNull())
    cells = {n: F.get(F.col("cells"), F.col(f"pos_{n}") - 1) for n in REQUIRED_HEADERS}
    return rows.select(
        "doc_id", "row_no", "fetched_at",
        *[cells[n].alias(n) for n in REQUIRED_HEADERS],
        F.coalesce(F.size("cells") >= F.col("pos_global_id"), F.lit(False)).alias("has_key"),
    )


def sheet_header_bind(docs: DataFrame) -> DataFrame:
    return bound_rows(parse_documents(docs)).select("doc_id", "row_no", *REQUIRED_HEADERS)


def sheet_rejects(docs: DataFrame) -> DataFrame:
    """Rejected documents (row_no NULL) and rejected keyless rows of accepted documents."""
    parsed = parse_documents(docs)
    bad_docs = parsed.filter(F.col("reason").isNotNull()).select(
        "doc_id", F.lit(None).cast("bigint").alias("row_no"), "reason", "missing")
    bad_rows = bound_rows(parsed).filter(~F.col("has_key")).select(
        "doc_id", "row_no", F.lit("no_key").alias("reason"), F.lit(None).cast("string").alias("missing"))
    return bad_docs.unionByName(bad_rows)


def config_rows(parsed: DataFrame) -> DataFrame:
    """Keyed data rows with routing fields defaulted to '' (the job config's input rows)."""
    blank = F.lit("")
    return bound_rows(parsed).filter(F.col("has_key")).select(
        "doc_id", "row_no", "fetched_at",
        F.col("global_id").alias("job_global_id"),
        F.coalesce("sent_by", blank).alias("sent_by"),
        F.coalesce("name", blank).alias("name"),
        F.coalesce("additional_cc", blank).alias("cc"),
    )


def fold_job_config(rows: DataFrame) -> DataFrame:
    """One row per key: routing fields of the last row in (doc_id, row_no) order, first position."""
    pos = F.struct("doc_id", "row_no")
    agg = rows.groupBy("job_global_id").agg(
        F.max_by(F.struct("sent_by", "name", "cc"), pos).alias("last"),
        F.min(pos).alias("first"),
    )
    return agg.select(
        "job_global_id",
        F.col("first.doc_id").alias("first_doc_id"), F.col("first.row_no").alias("first_row_no"),
        F.col("last.sent_by").alias("sent_by"), F.col("last.name").alias("name"), F.col("last.cc").alias("cc"),
    )


def sheet_job_config(docs: DataFrame) -> DataFrame:
    return fold_job_config(config_rows(parse_documents(docs)))

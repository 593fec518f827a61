"""Warehouse table scans.

Each table is one Parquet dataset under a root folder (``<root>/<name>.parquet``). Readers select
only the columns a caller asks for, so Parquet column pruning and filter pushdown reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of each input table, in their stored order.
TABLE_COLUMNS = {
    "jobs": ["id", "global_id", "title", "posted_at"],
    "users": ["id", "global_id", "nationality", "created_at"],
    "job_applications": ["id", "job_id", "user_id", "status", "created_at"],
    "candidate_recs": ["job_id", "recommend_at", "candidate_id"],
    "staff_emails": ["user_global_id", "email"],
    "match_scores": ["job_global_id", "candidate_id", "score", "version"],
    "sheet_docs": ["doc_id", "fetched_at", "body"],
    "rec_responses": ["response_id", "doc_id", "job_global_id", "http_status", "received_at", "body"],
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """Scan one input table, projecting ``columns`` (all when omitted)."""
    df = spark.read.parquet(table_path(root, name))
    return df.select(*(columns or TABLE_COLUMNS.get(name, df.columns)))


class Tables:
    """Access to the input tables of one root folder.

    Each table's files are listed and its schema read once per instance; projections of it are
    cheap and Spark prunes columns and reuses identical scans inside one plan.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._scans: dict[str, DataFrame] = {}

    def read(self, name: str, columns: list[str] | None = None) -> DataFrame:
        if name not in self._scans:
            self._scans[name] = self.spark.read.parquet(table_path(self.root, name))
        df = self._scans[name]
        return df.select(*(columns or TABLE_COLUMNS.get(name, df.columns)))

    def __getattr__(self, name: str) -> DataFrame:
        if name in TABLE_COLUMNS:
            return self.read(name)
        raise AttributeError(name)

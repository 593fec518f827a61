"""Connected components of a graph of links, as joins and groupings.

Links are two columns of long numbers. The graph is never collected: in each step every node takes the
smallest label among its neighbours, and labels are followed one step further, so that long chains
shorten quickly. Labels are written to the shared checkpoint folder between the steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candor.llm.stored import stored


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row per linked node: ``node`` and ``label``, the smallest node it is connected to.

    Needs ``spark.checkpoint.dir``. Nulls link nothing; without links the result is empty.
    """
    both = links.select(F.col(a).alias("node"), F.col(b).alias("other")).filter("node is not null and other is not null and node <> other")
    edges = stored(both.union(both.select("other", "node")).distinct(), "edges")
    labels = stored(edges.groupBy("node").agg(F.least(F.col("node"), F.min("other")).alias("label")), "labels")
    while True:
        near = edges.join(labels.withColumnsRenamed({"node": "other", "label": "near"}), "other").groupBy("node").agg(F.min("near").alias("near"))
        nearer = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("mid"))
        # A label is itself a node, whose own label may be smaller still.
        onward = labels.select(F.col("node").alias("mid"), F.col("label").alias("far"))
        new = stored(nearer.join(onward, "mid", "left").select("node", "old", F.least("mid", "far").alias("label")), "labels")
        labels = new.select("node", "label")
        if new.filter("old <> label").isEmpty():
            return labels

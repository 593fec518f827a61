"""Mix sources to target weights with Sainte-Lague apportionment.

A mix takes as many words as the corpus holds and shares them over the sources by weight. A source
supplies at most ``MAX_EPOCHS`` times its own words; what it can't supply is shared over the others.
Each source's target is turned into an integer number of equal blocks by highest quotients, and these
into integer quotas for the source's shards. Within a shard the documents stand in seeded order on a
line of words; the quota takes whole passes over it and then the first blocks of the next pass.

All steps are joins, sums and windows. A source of n words has about sqrt(n / SHARD_SCALE) shards, so
neither the shards of a large source nor the documents of a shard become too many for one task. Null texts have no words; null sources form one source, which sorts last.
Repeated rows count as documents of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MAX_EPOCHS = 3
BLOCK_WORDS = 16
SHARD_SCALE = 100
WEIGHTS = (5, 2, 1)


def word_count(text: Column) -> Column:
    """Words in a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t-\r]+")), F.lit(0)).cast("long")


def apportion(parts: DataFrame, group: list[str], order: list[str], size: str, seats: str, out: str) -> DataFrame:
    """Share each group's whole number of ``seats`` over its rows by Sainte-Lague.

    Seat k of a row has the quotient size / (2k + 1); the highest quotients win, ties go to the first
    row in ``order``. Two divisors bound every row's result from both sides, and the bounds of all n
    rows of a group lie at most 2n seats apart, so only those seats are ranked.
    """
    whole = Window.partitionBy(*group)
    bounded = (parts.withColumn("_total", F.sum(size).over(whole)).withColumn("_n", F.count("*").over(whole))
               .withColumn("_low", F.when((F.col(seats) > F.col("_n")) & (F.col("_total") > 0), F.greatest(
                   F.lit(0), F.floor(F.col(size) * (F.col(seats) - F.col("_n")) / F.col("_total") - 0.5))).otherwise(0).cast("long"))
               .withColumn("_high", F.when(F.col("_total") > 0, F.ceil(
                   F.col(size) * (F.col(seats) + F.col("_n")) / F.col("_total") + 0.5)).otherwise(0).cast("long"))
               .withColumn("_open", F.col(seats) - F.sum("_low").over(whole)))
    offers = bounded.withColumn("_seat", F.explode(F.when(
        F.col("_high") > F.col("_low"), F.sequence(F.col("_low"), F.col("_high") - 1)).otherwise(F.array(F.lit(-1).cast("long")))))
    best = Window.partitionBy(*group).orderBy((F.col("_seat") < 0), (F.col(size) / (2 * F.col("_seat") + 1)).desc(), *order, "_seat")
    won = (F.row_number().over(best) <= F.col("_open")) & (F.col("_seat") >= 0)
    keep = [c for c in parts.columns if c not in (group + order)]
    return (offers.withColumn("_won", won.cast("long")).groupBy(*dict.fromkeys([*group, *order]))
            .agg(*[F.first(c).alias(c) for c in keep], (F.first("_low") + F.sum("_won")).alias(out)))


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Targets are min(limit, level * weight), where the level makes them add up to all words. Sorted by
    limit / weight, the sources at their limit come first, so running sums give the level.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    rows = (sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(max_epochs)))
            .withColumn("reach", F.col("limit") / F.col("weight")))
    everything = Window.partitionBy(F.lit(0))
    before = everything.orderBy("reach", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))))
    rank = F.row_number().over(everything.orderBy("reach", F.col("source").asc_nulls_last()))
    rows = rows.withColumn("_from", F.struct(rank.alias("rank"), level.alias("level")))
    rows = rows.withColumn("_level", F.min(F.when(F.col("reach") >= F.col("_from.level"), F.col("_from"))).over(everything)["level"])
    return rows.withColumn("target", F.least(F.col("limit"), F.col("_level") * F.col("weight"))) \
               .select("source", "source_size", "target")


def mix(docs: DataFrame, seed: int = 7, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS,
        block_words: int = BLOCK_WORDS, key: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """One row per document: ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``source`` and ``shard``.

    ``taken`` counts the words that the mix takes from the document, repeats included, and is at most
    ``max_epochs`` times its size. The same rows and seed always give the same mix.
    """
    sized = docs.select(F.col(key).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    everything = Window.partitionBy(F.lit(0))
    blocks = F.floor(F.sum("target").over(everything) / block_words + 0.5).cast("long")
    sources = apportion(source_targets(totals, weights, max_epochs).withColumn("blocks", blocks).withColumn("_all", F.lit(0)),
                        ["_all"], ["source"], "target", "blocks", "source_blocks")
    sources = sources.select(F.col("source").alias("_source"), "source_size", "target", "source_blocks",
                             F.ceil(F.sqrt(F.col("source_size") / SHARD_SCALE) + 1).cast("long").alias("n_shards"))
    draw = F.xxhash64(F.lit(seed), F.col("doc_id"))
    placed = (sized.join(sources, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
              .withColumn("shard", F.pmod(draw, F.col("n_shards"))))
    shards = placed.groupBy("source", "shard").agg(F.sum("size").alias("shard_size"), F.first("source_blocks").alias("source_blocks"))
    quotas = apportion(shards, ["source"], ["shard"], "shard_size", "source_blocks", "quota").select(
        F.col("source").alias("_source"), F.col("shard").alias("_shard"), "shard_size", (F.col("quota") * block_words).alias("quota_words"))
    line = Window.partitionBy("source", "shard").orderBy(F.xxhash64(F.lit(seed + 1), F.col("doc_id")), "doc_id", "size")
    lined = (placed.withColumn("_start", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
             .join(quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("shard") == F.col("_shard"))))
    passes = F.floor(F.col("quota_words") / F.greatest(F.col("shard_size"), F.lit(1)))
    rest = F.col("quota_words") - passes * F.col("shard_size") - F.col("_start")
    taken = F.when(passes >= max_epochs, F.col("size") * max_epochs).otherwise(
        passes * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest)))
    return lined.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), "source", "shard")

"""Near-duplicate documents by improved consistent weighted sampling.

A document is a weighted set of five-word shingles: occurrences times inverse document frequency. The
samples of two sets agree with a probability equal to their weighted Jaccard similarity. Samples are
grouped into bands; documents that share a band are compared on their full weighted sets, and those of
similarity ``MIN_SIMILARITY`` or more are linked. Linked documents form a class, named by its smallest
``doc_id``. The total weights of two similar sets differ by little, so a band only brings together
documents of neighbouring total weight: a passage that stands in texts of all lengths makes no large band.

Document frequencies are kept in a table of ``FREQUENCY_BUCKETS`` hashed counts. What a bucket adds to a rare
shingle's count is a fixed share of the corpus, so weights mean the same at any size: only shingles that stand in
a noticeable share of all texts weigh less. A text and its copies, exact or near, count about once; else what a
much copied text shares with its near copies would weigh too little to link them. For that, a text counts only if
each of its ``FIRST_HASHES`` smallest shingle hashes, under as many hash functions, is new to the corpus. Near
copies have most of these hashes in common.

Equal texts are folded first, so a group of copies costs one comparison. In a band that several texts share, all
are compared with the band's first text. The texts of bands where more than one class is left are then grouped anew
by their rarest shingles. Two similar sets always share one of those that hold the first ``1 - MIN_SIMILARITY`` of
their weight. What stands after the first shingle that two sets share bounds how similar they can be, so a text with
many words of its own is not compared with the family that it was copied from, nor are texts that only share a common
passage. In these groups all texts are compared with the ``LEADERS`` that have the least of their own, then with the
next ones, sixteen times as many, and so on, until no text can have a link to another class of its group. Texts of one
class are never paired, and no group is ever gathered.

Null and empty texts have no shingles and stay alone. Repeated rows belong to one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candor.llm.components import components
from candor.llm.stored import stored
from candor.llm.word_hashes import blocks, counted, hash_words, mixed, shingles

MIN_SIMILARITY = 0.8
BANDS = 14
ROWS = 4
FREQUENCY_BUCKETS = 1 << 17
FIRST_HASHES = 4
LEADERS = 64
MOST_LEADERS = 4096
#: Room for rounding where weights are compared with bounds.
SLACK = 1e-4

# Quantiles of the two random variables of the sampling scheme, indexed by 16 random bits each.
_U = (np.arange(1 << 16) + 0.5) / (1 << 16)


def _gamma_quantiles() -> np.ndarray:
    """Quantiles of the Gamma(2, 1) distribution, P(x) = 1 - (1 + x) exp(-x)."""
    x = np.linspace(0, 40, 1 << 20)
    return np.interp(_U, 1 - (1 + x) * np.exp(-x), x)


_GAMMA = _gamma_quantiles().astype(np.float32)
_LOG_GAMMA = np.log(_GAMMA)
_UNIFORM = _U.astype(np.float32)


def originals(rows: DataFrame) -> DataFrame:
    """The ``doc_id`` of each text that is not a copy, exact or near, of one with a smaller ``doc_id``; see above."""
    multipliers = mixed(np.arange(101, 101 + FIRST_HASHES, dtype=np.uint64)) | np.uint64(1)

    def smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy()
            for first, _, data, offsets in blocks(batch.column(1)):
                h, at = shingles(hash_words(data, offsets))
                text = np.flatnonzero(np.diff(at))
                for m in multipliers if len(text) else ():
                    least = np.minimum.reduceat(mixed(h * m), at[text])
                    yield pa.RecordBatch.from_arrays([pa.array(least.view(np.int64)), pa.array(ids[first + text])], ["hash", "doc_id"])

    first = rows.select("doc_id", "text").mapInArrow(smallest, "hash long, doc_id long").groupBy("hash").agg(F.min("doc_id").alias("doc_id"))
    return first.groupBy("doc_id").agg(F.count("*").alias("n")).filter(F.col("n") == FIRST_HASHES).select("doc_id")


def document_frequencies(texts: DataFrame) -> np.ndarray:
    """Texts per shingle bucket. Each row of ``texts`` counts once."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(FREQUENCY_BUCKETS, np.int64)
        for batch in batches:
            for _, _, data, offsets in blocks(batch.column(0)):
                _, h, _ = counted(shingles(hash_words(data, offsets)))
                total += np.bincount((h & np.uint64(FREQUENCY_BUCKETS - 1)).astype(np.int64), minlength=FREQUENCY_BUCKETS)
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(total[at])], ["bucket", "n"])

    sums = texts.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out = np.zeros(FREQUENCY_BUCKETS, np.int64)
    out[sums["bucket"].to_numpy()] = sums["n"].to_numpy()
    return out


def inverse_frequencies(frequencies: np.ndarray, documents: int) -> np.ndarray:
    """Weight per bucket: 1 plus the logarithm of counted texts per text with the shingle."""
    return (1 + np.log((documents + 1) / (np.minimum(frequencies, documents) + 1))).astype(np.float32)


def weighted_sets(data: np.ndarray, offsets: np.ndarray, idf: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's distinct shingles, sorted: (text number, shingle hash, weight)."""
    text, h, times = counted(shingles(hash_words(data, offsets)))
    return text, h, times.astype(np.float32) * idf[h & np.uint64(FREQUENCY_BUCKETS - 1)]


def samples(text: np.ndarray, h: np.ndarray, weight: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts that have shingles, and ``n`` consistent samples of each, hashed to 64 bits."""
    starts = np.flatnonzero(np.append(True, text[1:] != text[:-1])) if len(text) else np.zeros(0, np.int64)
    lengths = np.diff(np.append(starts, len(text)))
    log_weight = np.log(weight)
    out = np.zeros((len(starts), n), np.uint64)
    low = np.uint64(0xFFFF)
    h = mixed(h)
    multipliers = mixed(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)
    for k in range(n if len(starts) else 0):
        bits = h * multipliers[k]
        r, c, beta = _GAMMA[bits >> np.uint64(48)], _LOG_GAMMA[(bits >> np.uint64(32)) & low], _UNIFORM[(bits >> np.uint64(16)) & low]
        t = np.floor(log_weight / r + beta)
        score = c - r * (t - beta + 1)
        least = np.flatnonzero(score == np.repeat(np.minimum.reduceat(score, starts), lengths))
        _, first = np.unique(text[least], return_index=True)
        pick = least[first]
        out[:, k] = mixed(h[pick] + t[pick].astype(np.int64).astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
    return text[starts], out


def weight_classes(text: np.ndarray, weight: np.ndarray, min_similarity: float) -> np.ndarray:
    """The lower of the two classes of total weight that each text belongs to.

    The lighter of two similar sets has at least ``min_similarity`` of the other's weight, so their classes
    are the same or neighbours, and with two classes each they share one.
    """
    starts = np.flatnonzero(np.append(True, text[1:] != text[:-1])) if len(text) else np.zeros(0, np.int64)
    totals = np.add.reduceat(weight.astype(np.float64), starts) if len(text) else np.zeros(0)
    return np.floor(np.log(totals) / (0.001 - np.log(min_similarity))).astype(np.int64)


def _band_keys(texts: DataFrame, idf: np.ndarray, min_similarity: float) -> DataFrame:
    """``band`` (two hashes per text and band, one for each class of total weight) and ``node``."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column(0).to_numpy()
            for first, _, data, offsets in blocks(batch.column(1)):
                sets = weighted_sets(data, offsets, idf)
                text, found = samples(*sets, BANDS * ROWS)
                key = np.zeros((len(text), BANDS), np.uint64) + np.arange(1, BANDS + 1, dtype=np.uint64)
                for row in range(ROWS):
                    key = mixed(key + found[:, row::ROWS])
                low = weight_classes(sets[0], sets[2], min_similarity).astype(np.uint64)[:, None]
                key = np.concatenate([mixed(key + low), mixed(key + low + np.uint64(1))], axis=1)
                yield pa.RecordBatch.from_arrays([pa.array(key.ravel().view(np.int64)), pa.array(np.repeat(nodes[first + text], 2 * BANDS))], ["band", "node"])

    return texts.select("node", "text").mapInArrow(sketch, "band long, node long")


def rarest(text: np.ndarray, h: np.ndarray, weight: np.ndarray, frequencies: np.ndarray,
           min_similarity: float) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The shingles, rarest first, up to where the rest weighs less than ``min_similarity`` of the text's total.

    Returns (text number, shingle, weight from this shingle on, total weight). All texts rank shingles alike. If two
    texts had none of these in common, all that they share would lie in the rest of one of them, and be too little.
    """
    order = np.lexsort((h, frequencies[h & np.uint64(FREQUENCY_BUCKETS - 1)], text))
    text, h, weight = text[order], h[order], weight[order].astype(np.float64)
    _, starts, lengths = np.unique(text, return_index=True, return_counts=True)
    before = np.cumsum(weight) - weight
    total = np.repeat(np.add.reduceat(weight, starts) if len(text) else weight, lengths)
    left = total + np.repeat(before[starts], lengths) - before
    keep = left >= (min_similarity - SLACK) * total
    return text[keep], h[keep], left[keep], total[keep]


def _rare_keys(texts: DataFrame, idf: np.ndarray, min_similarity: float) -> DataFrame:
    """``band`` (one of the text's rarest shingles among ``texts``), ``node``, and the weights ``rest`` and ``total``."""
    frequencies = document_frequencies(texts)

    def pick(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = batch.column(0).to_numpy()
            for first, _, data, offsets in blocks(batch.column(1)):
                text, h, rest, total = rarest(*weighted_sets(data, offsets, idf), frequencies, min_similarity)
                yield pa.RecordBatch.from_arrays([pa.array(h.view(np.int64)), pa.array(nodes[first + text]), pa.array(rest), pa.array(total)],
                                                 ["band", "node", "rest", "total"])

    return texts.select("node", "text").mapInArrow(pick, "band long, node long, rest double, total double")


def _several(rows: DataFrame) -> DataFrame:
    """The bands whose rows have more than one ``label``, with the smallest ``total`` in each."""
    return rows.groupBy("band").agg(F.min("label").alias("x"), F.max("label").alias("y"), F.min("total").alias("lightest")) \
        .filter("x <> y").select("band", "lightest")


def _enough(rest: Column, total: Column, other: Column, min_similarity: float) -> Column:
    """Whether two sets that share at most ``rest`` can be similar, given both totals."""
    return rest >= (min_similarity - SLACK) / (1 + min_similarity) * (total + other)


def _still_open(keys: DataFrame, labels: DataFrame, min_similarity: float) -> DataFrame:
    """The rows of ``keys`` that may have a link to another class of their band, with their own class as ``label``."""
    rows = keys.join(labels, "node", "left").select(*keys.columns, F.coalesce("label", "node").alias("label"))
    rows = rows.join(_several(rows), "band").filter(_enough(F.col("rest"), F.col("total"), F.col("lightest"), min_similarity)).drop("lightest")
    return rows.join(_several(rows).select("band"), "band")


def weighted_jaccard(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Sum of the smaller weights over the sum of the larger ones; sets are (sorted hashes, weights)."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    least = float(np.minimum(a[1][i], b[1][j]).sum(dtype=np.float64))
    return least / (float(a[1].sum(dtype=np.float64)) + float(b[1].sum(dtype=np.float64)) - least)


def _linked(pairs: DataFrame, texts: DataFrame, idf: np.ndarray, min_similarity: float) -> DataFrame:
    """The pairs (``a``, ``b``) whose weighted sets are similar enough; each pair is to be given once."""
    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 64):
                batch = whole.slice(at, 64)
                sides = []
                for column in (2, 3):
                    sets = {}
                    for first, last, data, offsets in blocks(batch.column(column)):
                        text, h, weight = weighted_sets(data, offsets, idf)
                        cuts = np.searchsorted(text, np.arange(last - first + 1))
                        sets |= {first + i: (h[x:y], weight[x:y]) for i, (x, y) in enumerate(zip(cuts, cuts[1:], strict=False))}
                    sides.append(sets)
                similar = [weighted_jaccard(sides[0][i], sides[1][i]) >= min_similarity for i in range(batch.num_rows)]
                yield batch.select([0, 1]).filter(pa.array(similar, pa.bool_()))

    # Only the texts of the pairs are dealt out to meet each other. The pairs are written first, so that their size is
    # known and Spark can send few of them to all texts instead of moving the texts.
    pairs = stored(pairs, "pairs")
    nodes = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    texts = stored(texts.select("node", "text").join(nodes, "node", "left_semi"), "compared")
    first = texts.select(F.col("node").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("node").alias("b"), F.col("text").alias("text_b"))
    joined = pairs.join(first, "a").join(second, "b").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(verify, "a long, b long")


def duplicate_classes(docs: DataFrame, min_similarity: float = MIN_SIMILARITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``doc_id``, ``class_id`` and ``copy_of`` (the first document of equal text).

    Needs ``spark.checkpoint.dir``; ``key`` must be an integer. Rows with a null key are left out.
    """
    rows = docs.select(F.col(key).cast("long").alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text")).filter("doc_id is not null")
    digest = F.struct(F.xxhash64("text").alias("h"), F.hash("text").alias("g"), F.length("text").alias("n"))
    keyed = rows.select("doc_id", digest.alias("digest"), (F.btrim("text", F.lit(" \t\n\x0b\f\r")) == "").alias("blank"))
    first = keyed.filter("not blank").groupBy("digest").agg(F.min("doc_id").alias("node"))
    counts = originals(rows).select(F.col("doc_id").alias("node"), F.lit(True).alias("original"))
    first = stored(first.join(counts, "node", "left"), "distinct")
    # The digest is a column of its own, so that the join sorts by it without computing it at each comparison.
    texts = rows.withColumn("digest", digest).withColumnRenamed("doc_id", "node").join(first, ["node", "digest"])
    texts = stored(texts.select("node", "text", "original"), "texts")
    idf = inverse_frequencies(document_frequencies(texts.filter("original")), first.filter("original").count())

    bands = stored(_band_keys(texts, idf, min_similarity), "bands")
    shared = bands.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("b")).filter("a < b").select("band", "a")
    open_bands = stored(bands.join(shared, "band").select("band", "node", "a"), "bands")
    if open_bands.isEmpty():
        links, labels = None, None
    else:
        # Most bands are settled by comparing their texts with one of them.
        pairs = open_bands.filter("node > a").select("a", F.col("node").alias("b")).distinct()
        links = stored(_linked(pairs, texts, idf, min_similarity), "links")
        labels = components(links)
        # A text linked to its leader may still be the only link of one that is not, so all of a band's texts stay.
        classes = open_bands.join(labels, "node", "left").select("band", "node", F.coalesce("label", "node").alias("label"), F.lit(0).alias("total"))
        left = classes.join(_several(classes), "band").select("node").distinct()
        unsettled = stored(texts.join(left, "node", "left_semi").select("node", "text"), "unsettled")
        keys = _rare_keys(unsettled, idf, min_similarity)
        open_bands = stored(_still_open(keys, labels, min_similarity), "rare")
    n_leaders = LEADERS
    while not open_bands.isEmpty():
        order = F.struct((-F.col("rest") / F.col("total")).alias("own"), "node")
        place = F.row_number().over(Window.partitionBy("band").orderBy("order"))
        leaders = open_bands.withColumn("order", order).withColumn("place", place).filter(F.col("place") <= n_leaders).select(
            "band", "order", *[F.col(c).alias(f"{c}_a") for c in ("node", "label", "rest", "total")])
        possible = (F.col("label") != F.col("label_a")) & (order > F.col("order")) \
            & _enough(F.least("rest", "rest_a"), F.col("total"), F.col("total_a"), min_similarity)
        pairs = open_bands.join(leaders, "band").filter(possible).select(F.least("node", "node_a").alias("a"), F.greatest("node", "node_a").alias("b")).distinct()
        found = stored(_linked(pairs, unsettled, idf, min_similarity), "links")
        last = leaders.groupBy("band").agg(F.max("order").alias("last"))
        rest = open_bands.join(last, "band").filter(order > F.col("last")).drop("last", "label")
        if not found.isEmpty():
            links = links.union(found)
            labels = components(links)
        open_bands = stored(_still_open(rest, labels, min_similarity), "rare")
        n_leaders = min(16 * n_leaders, MOST_LEADERS)

    named = keyed.join(first, "digest", "left").withColumn("copy_of", F.when(F.col("blank"), F.col("doc_id")).otherwise(F.col("node")))
    out = named.select("doc_id", "copy_of").groupBy("doc_id").agg(F.min("copy_of").alias("copy_of"))
    if labels is None:
        return out.select("doc_id", F.col("copy_of").alias("class_id"), "copy_of")
    return out.join(labels.withColumnRenamed("node", "copy_of"), "copy_of", "left").select(
        "doc_id", F.coalesce("label", "copy_of").alias("class_id"), "copy_of")


def keep_first(docs: DataFrame, min_similarity: float = MIN_SIMILARITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` that name their class, one for each ``doc_id``; rows without a key stay."""
    classes = duplicate_classes(docs, min_similarity, key, text).filter("doc_id = class_id").select(F.col("doc_id").alias(key))
    return docs.join(classes, key, "left_semi").dropDuplicates([key]).union(docs.filter(F.col(key).isNull())).select(*docs.columns)

"""Find benchmark items inside documents.

Each item is a weighted set of five-word shingles (weights are occurrences). In a document, every window
of an item's length that shares a shingle with an item of that length gets a SimHash fingerprint; a window
without a common shingle has similarity 0. The items' fingerprints are indexed by RADIUS + 1 bit blocks:
two fingerprints within RADIUS bits agree on at least one whole block, so the index misses none. Each
candidate is then compared exactly, and counts when its weighted Jaccard similarity is ``MIN_SIMILARITY``
or more. Items of fewer than five words are searched as shingles of their own length.

Items are taken in passes of at most ``PASS_BYTES`` of text, so what a worker holds is bounded for any
benchmark, and every pass reads all documents. Null and empty items match nothing, and null or empty
texts contain nothing.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candor.llm.word_hashes import SHINGLE_WORDS, Words, blocks, hash_words, shingles

MIN_SIMILARITY = 0.8
RADIUS = 20
PASS_BYTES = 16 << 20
_BITS = np.arange(64, dtype=np.uint64)


def simhash(windows: np.ndarray) -> np.ndarray:
    """Fingerprints of rows of shingle hashes: each bit is the majority of the shingles' bits."""
    ones = ((windows[:, :, None] >> _BITS) & np.uint64(1)).sum(axis=1)
    return ((2 * ones > windows.shape[1]).astype(np.uint64) << _BITS).sum(axis=1, dtype=np.uint64)


class HammingIndex:
    """Fingerprints, sorted by the value of each of ``radius + 1`` bit blocks."""

    def __init__(self, prints: np.ndarray, radius: int = RADIUS):
        self.prints, self.radius = prints, radius
        cuts = [64 * i // (radius + 1) for i in range(radius + 2)]
        self.masks = [np.uint64((1 << b) - (1 << a)) for a, b in zip(cuts, cuts[1:], strict=False)]
        self.orders = [np.argsort(prints & mask, kind="stable") for mask in self.masks]

    def within(self, queries: np.ndarray) -> np.ndarray:
        """All pairs (query number, print number) at most ``radius`` bits apart, each once."""
        found = [np.zeros((0, 2), np.int64)]
        for mask, order in zip(self.masks, self.orders, strict=True):
            values = (self.prints & mask)[order]
            low, high = np.searchsorted(values, queries & mask, "left"), np.searchsorted(values, queries & mask, "right")
            query = np.repeat(np.arange(len(queries)), high - low)
            at = np.arange(len(query)) - np.repeat(np.cumsum(high - low) - (high - low), high - low) + low[query]
            pair = np.stack([query, order[at]], axis=1)
            found.append(pair[np.bitwise_count(queries[query] ^ self.prints[pair[:, 1]]) <= self.radius])
        return np.unique(np.concatenate(found), axis=0)


class BenchmarkIndex:
    """Benchmark items by shingle length and by number of shingles."""

    def __init__(self, ids: list[int], texts: list[str | None]):
        groups: dict[tuple[int, int], list[tuple[int, np.ndarray]]] = {}
        for item, text in zip(ids, texts, strict=True):
            for _, _, data, offsets in blocks(pa.array([text], pa.string())):
                words = hash_words(data, offsets)
                if len(words.hashes):
                    size = min(SHINGLE_WORDS, len(words.hashes))
                    found = shingles(words, size).hashes
                    groups.setdefault((size, len(found)), []).append((item, found))
        self.groups = {key: (items, HammingIndex(simhash(np.stack([h for _, h in items]))), np.unique(np.concatenate([h for _, h in items])))
                       for key, items in groups.items()}
        self.known = {size: np.unique(np.concatenate([g[2] for key, g in self.groups.items() if key[0] == size])) for size in {k[0] for k in groups}}

    def search(self, words: Words, min_similarity: float) -> Iterator[tuple[int, int, float]]:
        """(text number, item, similarity) of every match; an item may match a text more than once."""
        for size, known in self.known.items():
            found = shingles(words, size)
            hits = np.flatnonzero(_isin(found.hashes, known))
            for text in np.unique(np.searchsorted(found.offsets, hits, "right") - 1):
                own = found.hashes[found.offsets[text]:found.offsets[text + 1]]
                mine = hits[(hits >= found.offsets[text]) & (hits < found.offsets[text + 1])] - found.offsets[text]
                for (width, length), group in self.groups.items():
                    if width == size:
                        yield from ((int(text), *match) for match in _matches(own, mine, length, group, min_similarity))


def _isin(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is known: a table of bits excludes most before the exact search."""
    table = np.zeros(1 << 20, bool)
    table[known >> np.uint64(44)] = True
    maybe = np.flatnonzero(table[values >> np.uint64(44)])
    out = np.zeros(len(values), bool)
    out[maybe] = np.isin(values[maybe], known)
    return out


def _matches(own: np.ndarray, hits: np.ndarray, length: int, group: tuple, min_similarity: float) -> Iterator[tuple[int, float]]:
    items, index, shared = group
    hits = hits[np.isin(own[hits], shared)]
    if not len(hits):
        return
    length = min(length, len(own))
    starts = np.unique((hits[:, None] - np.arange(length)).ravel())
    starts = starts[(starts >= 0) & (starts <= len(own) - length)]
    for at in range(0, len(starts), 1024):
        windows = own[starts[at:at + 1024, None] + np.arange(length)]
        for row, item in index.within(simhash(windows)):
            a, b = Counter(windows[row].tolist()), Counter(items[item][1].tolist())
            common = (a & b).total()
            similarity = common / (a.total() + b.total() - common)
            if similarity >= min_similarity:
                yield items[item][0], similarity


def find_items(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY, key: str = "doc_id", text: str = "text",
               item: str = "item_id", item_text: str = "text") -> DataFrame:
    """One row per document row and item found in it: ``doc_id``, ``item_id`` and the highest ``similarity``."""
    rows = docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text"))
    items = benchmark.select(F.col(item).cast("long").alias("item_id"), F.col(item_text).alias("text")).filter("item_id is not null and text is not null").distinct()
    passes = math.ceil((items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / PASS_BYTES * 1.25) or 1
    kind = rows.schema["doc_id"].dataType.simpleString()
    found = None
    for turn in range(passes):
        part = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == turn).orderBy("item_id", "text").toArrow()
        index = BenchmarkIndex(part["item_id"].to_pylist(), part["text"].to_pylist())

        def search(batches: Iterator[pa.RecordBatch], index: BenchmarkIndex = index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                best: dict[tuple[int, int], float] = {}
                for first, _, data, offsets in blocks(batch.column(1)):
                    for row, name, similarity in index.search(hash_words(data, offsets), min_similarity):
                        best[first + row, name] = max(similarity, best.get((first + row, name), 0.0))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array([r for r, _ in best], pa.int64())), pa.array([i for _, i in best], pa.int64()),
                                                  pa.array(best.values(), pa.float64())], ["doc_id", "item_id", "similarity"])

        matches = rows.mapInArrow(search, f"doc_id {kind}, item_id long, similarity double")
        found = matches if found is None else found.union(matches)
    return found


def without_items(docs: DataFrame, benchmark: DataFrame, min_similarity: float = MIN_SIMILARITY, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose key has no benchmark item; rows without a key stay."""
    return docs.join(find_items(docs, benchmark, min_similarity, key, text).select(F.col("doc_id").alias(key)), key, "left_anti").select(*docs.columns)

"""An interpolated modified Kneser-Ney bigram model, counted in Spark.

Tokens are the words of a text (A-Z lower-cased) and one end token, which also stands before the first
word. Words are numbered by the order of their 64-bit hashes. Counting happens in shards: each task sends
every shard a sorted, packed array of the keys it has counted, so a frequent word is one entry per batch.

The model is a folder of sorted arrays below ``spark.checkpoint.dir``: word hashes and word pairs with
their counts. Workers map these files into memory, so all workers of a machine share one copy and only
the parts in use are loaded. From storage without a file path they are first copied to a temporary file,
which is unlinked once it is mapped.

A null text is an empty one: its only token is the end. Without any training text every token has
probability 1.
"""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from candor.llm.stored import stored
from candor.llm.word_hashes import blocks, hash_words
from candor.session import checkpoint_root

END = np.uint64(0x1F83D9ABFB41BD6B)
SHARD_KEYS = 1 << 21
MOST_WORDS = 1 << 32  # a pair's 64-bit key holds two word numbers
COUNTED = "shard int, keys binary, counts binary"


def pack(values: np.ndarray) -> bytes:
    """Compress whole numbers; sorted keys as differences, with bytes of equal weight side by side."""
    values = np.diff(values.astype(np.uint64), prepend=np.uint64(0))
    return zstandard.ZstdCompressor(level=1).compress(np.ascontiguousarray(values.view(np.uint8).reshape(-1, 8).T).tobytes())


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view(np.uint64).ravel(), dtype=np.uint64)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, sorted, with the sums of their counts."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    at = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
    return keys[at], np.add.reduceat(counts[order], at) if len(at) else counts[:0]


def _shard_rows(keys: np.ndarray, counts: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    """One row per shard: shard i takes the keys from bounds[i] up to bounds[i + 1]."""
    cuts = np.append(np.searchsorted(keys, bounds), len(keys))
    full = np.flatnonzero(np.diff(cuts))
    return pa.RecordBatch.from_arrays(
        [pa.array(full.astype(np.int32)), pa.array([pack(keys[cuts[i]:cuts[i + 1]]) for i in full], pa.binary()),
         pa.array([pack(counts[cuts[i]:cuts[i + 1]]) for i in full], pa.binary())], ["shard", "keys", "counts"])


def _merged(table: pa.Table) -> tuple[int, np.ndarray, np.ndarray]:
    keys = np.concatenate([unpack(k.as_py()) for k in table["keys"]])
    counts = np.concatenate([unpack(c.as_py()).astype(np.int64) for c in table["counts"]])
    return table["shard"][0].as_py(), *summed(keys, counts)


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """The address of a new folder below ``spark.checkpoint.dir``."""
    path = f"{checkpoint_root(spark)}/{purpose}/{uuid.uuid4().hex}"
    return re.sub("^(file:)?/+", "file:///", path)


def save(folder: str, name: str, array: np.ndarray) -> None:
    """Write an array; a retried task replaces the file by an equal one."""
    store, path = fs.FileSystem.from_uri(folder)
    store.create_dir(path)
    part = f"{path}/.{name}.{uuid.uuid4().hex}"
    with store.open_output_stream(part) as out:
        out.write(np.ascontiguousarray(array).data.cast("B") if array.size else b"")
    store.move(part, f"{path}/{name}")


def mapped(folder: str, name: str, dtype: type) -> np.ndarray:
    """An array of the model, mapped into memory; empty if there is no such file."""
    store, path = fs.FileSystem.from_uri(folder)
    path = f"{path}/{name}"
    if not store.get_file_info(path).size:
        return np.zeros(0, dtype)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, dtype, "r")
    with tempfile.NamedTemporaryFile() as local, store.open_input_stream(path) as source:
        while data := source.read(1 << 24):
            local.write(data)
        local.flush()
        return np.memmap(local.name, dtype, "r")


class Sharded(NamedTuple):
    """Sorted keys in shards, with parallel arrays of values."""

    folder: str
    name: str
    bounds: np.ndarray
    sizes: np.ndarray

    def keys(self, shard: int) -> np.ndarray:
        return mapped(self.folder, f"{self.name}-{shard}.keys", np.uint64)

    def find(self, queries: np.ndarray, opened: dict, dealt: np.ndarray | None = None) -> np.ndarray:
        """The rank of each query among all keys, or -1. ``opened`` keeps the mapped arrays; ``dealt`` holds the
        values that decided each key's shard, if they are not the keys."""
        dealt = queries if dealt is None else dealt
        order = np.argsort(dealt)
        asked = queries[order]
        cuts = np.append(np.searchsorted(dealt[order], self.bounds), len(asked))
        before = np.concatenate([[0], np.cumsum(self.sizes)])
        found = np.full(len(asked), -1)
        for shard in np.flatnonzero((np.diff(cuts) > 0) & (self.sizes > 0)):
            keys = opened.setdefault((self.name, shard), None)
            if keys is None:
                keys = opened[self.name, shard] = self.keys(shard)
            part = asked[cuts[shard]:cuts[shard + 1]]
            at = np.minimum(np.searchsorted(keys, part), len(keys) - 1)
            found[cuts[shard]:cuts[shard + 1]] = np.where(keys[at] == part, at + before[shard], -1)
        out = np.empty_like(found)
        out[order] = found
        return out

    def values(self, kind: str, dtype: type, at: np.ndarray, opened: dict) -> np.ndarray:
        """Values of the keys at these ranks; 0 for rank -1."""
        out = np.zeros(len(at), dtype)
        before = np.concatenate([[0], np.cumsum(self.sizes)])
        shard = np.searchsorted(before, at, "right") - 1
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(len(self.sizes) + 1))
        for i in np.flatnonzero(np.diff(cuts)):
            if (self.name, i, kind) not in opened:
                opened[self.name, i, kind] = mapped(self.folder, f"{self.name}-{i}.{kind}", dtype)
            rows = order[cuts[i]:cuts[i + 1]]
            out[rows] = opened[self.name, i, kind][at[rows] - before[i]]
        return out


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Token hashes of several texts, each closed by the end token, and where each text starts."""
    words = hash_words(data, offsets)
    return np.insert(words.hashes, words.offsets[1:], END), words.offsets + np.arange(len(words.offsets))


def _count(texts: DataFrame, keys_of: Callable[[np.ndarray], np.ndarray], bounds: np.ndarray) -> DataFrame:
    """Count the keys of all texts, as packed rows per shard. ``keys_of`` turns tokens into keys."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts: list[np.ndarray] = []
        for batch in batches:
            for _, _, data, offsets in blocks(batch.column(0)):
                parts.append(keys_of(tokens(data, offsets)[0]))
                if sum(map(len, parts)) > 3_000_000:
                    yield _shard_rows(*np.unique(np.concatenate(parts), return_counts=True), bounds)
                    parts = []
        if parts:
            yield _shard_rows(*np.unique(np.concatenate(parts), return_counts=True), bounds)

    return texts.mapInArrow(count, COUNTED)


def shard_bounds(top: int, n_keys: int) -> np.ndarray:
    """Smallest keys of shards that cut 0 .. top evenly, of about SHARD_KEYS keys each."""
    shards = max(1, -(-n_keys // SHARD_KEYS))
    return np.array([top * i // shards for i in range(shards)], np.uint64)


class LanguageModel(NamedTuple):
    """Where the arrays lie, and what is small: totals and discounts."""

    words: Sharded
    pairs: Sharded
    contexts: Sharded
    train_tokens: int
    pair_types: int
    word_discounts: np.ndarray
    pair_discounts: np.ndarray
    left_over: float


def _discounts(n: np.ndarray) -> np.ndarray:
    """Discounts for counts 0, 1, 2 and 3 or more, from how many keys occur once to four times."""
    n = np.maximum(n.astype(float), 1)
    y = n[0] / (n[0] + 2 * n[1])
    return np.concatenate([[0.0], np.clip([i + 1 - (i + 2) * y * n[i + 1] / n[i] for i in range(3)], 0.05, [0.95, 1.9, 2.8])])


def train(texts: DataFrame, text: str = "text") -> LanguageModel:
    """Count all texts and write the model."""
    rows = texts.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    folder = shared_folder(texts.sparkSession, "language_models")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bounds = shard_bounds(1 << 64, size // 16)

    def word_shard(table: pa.Table) -> pa.Table:
        shard, keys, counts = _merged(table)
        save(folder, f"words-{shard}.keys", keys)
        save(folder, f"words-{shard}.count", counts)
        return pa.table({"shard": pa.array([shard], pa.int32()), "size": [len(keys)], "total": [int(counts.sum())]})

    made = _count(rows, lambda t: t, bounds).groupBy("shard").applyInArrow(word_shard, "shard int, size long, total long").toArrow()
    sizes = np.zeros(len(bounds), np.int64)
    sizes[made["shard"].to_numpy()] = made["size"].to_numpy()
    words, types = Sharded(folder, "words", bounds, sizes), int(sizes.sum())
    if types > MOST_WORDS:
        raise ValueError(f"{types} distinct words; a pair's key has room for {MOST_WORDS}")

    def pair_keys() -> Callable[[np.ndarray], np.ndarray]:
        opened: dict = {}

        def keys(t: np.ndarray) -> np.ndarray:
            ids = words.find(t, opened).astype(np.uint64)
            return np.roll(ids, 1) << np.uint64(32) | ids  # a block's last token is an end, which stands before its first

        return keys

    pair_bounds = shard_bounds(max(types, 1), size // 8) << np.uint64(32)

    def pair_shard(table: pa.Table) -> pa.Table:
        shard, keys, counts = _merged(table)
        save(folder, f"pairs-{shard}.keys", keys)
        save(folder, f"pairs-{shard}.count", counts)
        first = keys >> np.uint64(32)
        context, at = np.unique(first, return_index=True)
        sums = [np.add.reduceat((counts == n) if n < 3 else (counts > 2), at, dtype=np.int64) for n in (1, 2, 3)]
        save(folder, f"contexts-{shard}.keys", context)
        for kind, values in zip(("total", "once", "twice", "more"), (np.add.reduceat(counts, at), *sums), strict=True):
            save(folder, f"contexts-{shard}.{kind}", values)
        second, before = np.unique(keys & np.uint64(0xFFFFFFFF), return_counts=True)
        row = _shard_rows(second, before, follow_bounds)
        about = np.bincount(np.minimum(counts, 5), minlength=6)[1:5]
        info = pa.array([[len(keys), len(context), *about.tolist()]] * row.num_rows, pa.list_(pa.int64()))
        return pa.Table.from_batches([row]).append_column("info", info).append_column("own", pa.array([shard] * row.num_rows, pa.int32()))

    follow_bounds = np.concatenate([[0], np.cumsum(sizes)[:-1]]).astype(np.uint64)
    followers = _count(rows, pair_keys(), pair_bounds).groupBy("shard").applyInArrow(pair_shard, f"{COUNTED}, info array<long>, own int")
    followers = stored(followers, "followers")
    about = followers.select("own", "info").distinct().toArrow()
    info = np.array(about["info"].to_pylist(), np.int64).reshape(-1, 6)
    pair_sizes, context_sizes = np.zeros(len(pair_bounds), np.int64), np.zeros(len(pair_bounds), np.int64)
    pair_sizes[about["own"].to_numpy()], context_sizes[about["own"].to_numpy()] = info[:, 0], info[:, 1]

    def follower_shard(table: pa.Table) -> pa.Table:
        shard, keys, counts = _merged(table)
        start = int(follow_bounds[shard])
        before = np.zeros(int(sizes[shard]), np.uint32)
        before[keys.astype(np.int64) - start] = counts
        save(folder, f"words-{shard}.before", before)
        return pa.table({"about": pa.array([np.bincount(np.minimum(counts, 5), minlength=6)[1:5].tolist()], pa.list_(pa.int64()))})

    after = followers.select("shard", "keys", "counts").groupBy("shard").applyInArrow(follower_shard, "about array<long>").toArrow()
    follow = np.array(after["about"].to_pylist(), np.int64).reshape(-1, 4).sum(axis=0)
    pair_types, discounts = int(pair_sizes.sum()), _discounts(follow)
    taken = discounts[1:] @ np.array([follow[0], follow[1], types - follow[0] - follow[1]])
    return LanguageModel(words, Sharded(folder, "pairs", pair_bounds, pair_sizes),
                         Sharded(folder, "contexts", pair_bounds >> np.uint64(32), context_sizes),
                         int(sum(made["total"].to_pylist())), pair_types, discounts, _discounts(info[:, 2:].sum(axis=0)),
                         taken / pair_types if pair_types else 1.0)


def token_probabilities(model: LanguageModel, hashes: np.ndarray, opened: dict) -> tuple[np.ndarray, np.ndarray]:
    """Of each token: its count in training, and its probability after the token before it."""
    ids = model.words.find(hashes, opened)
    count = model.words.values("count", np.int64, ids, opened)
    before = model.words.values("before", np.uint32, ids, opened).astype(np.int64)
    types = int(model.words.sizes.sum())
    alone = np.maximum(before - model.word_discounts[np.minimum(before, 3)], 0) / max(model.pair_types, 1) + model.left_over / (types + 1)
    context = np.roll(ids, 1)
    known = (ids >= 0) & (context >= 0)
    pair = np.full(len(ids), -1)
    pair[known] = model.pairs.find(context[known].astype(np.uint64) << np.uint64(32) | ids[known].astype(np.uint64), opened)
    times = model.pairs.values("count", np.int64, pair, opened)
    at = np.full(len(ids), -1)
    at[context >= 0] = model.contexts.find(context[context >= 0].astype(np.uint64), opened)
    total, once, twice, more = (model.contexts.values(kind, np.int64, at, opened) for kind in ("total", "once", "twice", "more"))
    spared = np.stack([once, twice, more], axis=1) @ model.pair_discounts[1:]
    seen = np.maximum(times - model.pair_discounts[np.minimum(times, 3)], 0)
    return count, np.where(total > 0, (seen + spared * alone) / np.maximum(total, 1), alone)


def score(texts: Column, model: LanguageModel) -> Column:
    """A struct per text: ``n_tokens``, ``n_known``, ``score`` (log10 probability) and ``base_score`` (the
    same with single words and add-one smoothing)."""
    @F.arrow_udf("n_tokens long, n_known long, base_score double, score double")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        opened: dict = {}
        for batch in batches:
            columns: list[list[np.ndarray]] = [[], [], [], []]
            for _, _, data, offsets in blocks(batch):
                hashes, starts = tokens(data, offsets)
                count, chance = token_probabilities(model, hashes, opened)
                base = np.log10((count + 1) / (model.train_tokens + int(model.words.sizes.sum()) + 1))
                for out, values in zip(columns, (np.ones(len(hashes), np.int64), (count > 0).astype(np.int64), base, np.log10(chance)), strict=True):
                    out.append(np.add.reduceat(values, starts[:-1]))
            empty = [np.zeros(0, np.int64)] * 2 + [np.zeros(0)] * 2
            yield pa.StructArray.from_arrays([pa.array(np.concatenate([none, *c])) for none, c in zip(empty, columns, strict=True)],
                                             ["n_tokens", "n_known", "base_score", "score"])

    return judge(texts)

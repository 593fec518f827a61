"""Remove byte strings that already occurred earlier in the corpus.

Every byte covered by a string of ``LENGTH`` bytes that also starts earlier (in a document with a smaller
key, or further left in the same one) is removed; the first occurrence stays. Strings are compared by
64-bit hash and never cross documents. ``repeat_groups`` lists the repeated strings with all their places.

All windows of ``LENGTH`` bytes would be far more data than the texts, so windows are handled in runs. The
signature of a window is the smallest hash of its ``GRAM``-byte parts; equal windows have equal signatures,
and neighbouring windows mostly share theirs. Three passes over the texts find

1. runs (as whole strings) that occur more than once, and signatures with more than one different run;
2. the different runs of such signatures, and runs that hold theirs twice. Those of one signature meet in one
   task, which sorts their suffixes and scans the intervals of common prefixes for maximal repeats;
3. what to remove: runs that occurred earlier as a whole, and windows of repeats that occurred earlier.

A signature with more than ``CROWDED`` different runs, such as a common phrase among ever new words, would be too
much for one task. The windows of its runs are dealt by their own hashes and grouped one by one.

Between the passes only sorted tables of hashes with their first positions are kept, in the shared folder
of ``spark.checkpoint.dir``, from where workers map them. Tasks send each shard their first occurrence of a
hash, so a passage that stands in every document is one entry per batch and gathers nowhere.

A null text is empty. Rows of equal key and text are one document and remove nothing from each other.
Rows without a key count as later than all others.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candor.llm.language_model import Sharded, pack, save, shard_bounds, shared_folder, unpack
from candor.llm.stored import stored
from candor.llm.suffix_intervals import maximal_repeats
from candor.llm.word_hashes import blocks, mixed, powers

LENGTH = 100
GRAM = 24
SPAN = LENGTH - GRAM + 1  # parts of a window, and most windows of a run
CROWDED = 10_000
HASHED = 1 << 20
LAST_KEY = (1 << 63) - 1
_BYTES = np.random.default_rng(20240502).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
PACKED = "shard int, keys binary, docs binary, starts binary, signatures binary"
PIECES = "shard int, keys binary, docs binary, starts binary, sizes binary, data binary"
FOUND = "shard int, size long, passage long, length long, first long, last long, place long, run long, doc_id long, run_start long, offset long"


def running_sums(data: np.ndarray) -> np.ndarray:
    """Sums of which ``string_hashes`` takes the hash of any part of the data."""
    return np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTES[data] * powers(len(data) + 1)[0][:len(data)], dtype=np.uint64)])


def string_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of the byte strings from start to end (exclusive)."""
    return mixed((sums[end] - sums[start]) * powers(len(sums))[1][start] + (end - start).astype(np.uint64))


def spread(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """All positions from each start on, ``size`` of them, one after another."""
    return np.arange(size.sum()) + np.repeat(start - np.cumsum(size) + size, size)


def passage_hashes(data: np.ndarray, start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Hashes of the strings of ``size`` bytes from each start on, which may overlap and be many times the data in all.

    Sums and powers take many times the memory of what they are made from, so about ``HASHED`` bytes are hashed at once.
    """
    before, out = np.cumsum(size) - size, np.zeros(len(size), np.uint64)
    cuts = np.append(np.flatnonzero(np.diff(before // HASHED, prepend=-1)), len(size))
    for a, b in zip(cuts, cuts[1:], strict=False):
        end = np.cumsum(size[a:b])
        out[a:b] = string_hashes(running_sums(data[spread(start[a:b], size[a:b])]), end - size[a:b], end)
    return out


class Runs(NamedTuple):
    """Runs of windows with one signature: windows start at first .. last of the block's bytes."""

    first: np.ndarray
    last: np.ndarray
    signature: np.ndarray
    text: np.ndarray
    sums: np.ndarray
    grams: np.ndarray

    def whole(self) -> np.ndarray:
        return string_hashes(self.sums, self.first, self.last + LENGTH)

    def loops(self, chosen: np.ndarray) -> np.ndarray:
        """Which of the chosen runs hold their signature twice; only these can repeat a window in themselves."""
        out = np.zeros(len(chosen), bool)
        for at in range(0, len(chosen), 10_000):
            part = chosen[at:at + 10_000]
            size = self.last[part] - self.first[part] + LENGTH - GRAM + 1
            begin = np.cumsum(size) - size
            same = mixed(self.grams[np.arange(size.sum()) + np.repeat(self.first[part] - begin, size)]) == np.repeat(self.signature[part], size)
            out[at:at + 10_000] = np.add.reduceat(same, begin, dtype=np.int64) > 1
        return out

    def windows(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Start and text number of every window of the chosen runs."""
        size = (self.last - self.first + 1)[chosen]
        return spread(self.first[chosen], size), np.repeat(self.text[chosen], size)


def find_runs(data: np.ndarray, offsets: np.ndarray) -> Runs:
    """Cut the windows of the texts that ``blocks`` yields into runs."""
    sums, down = running_sums(data), powers(len(data) + 1)[1]
    n = len(data) - LENGTH + 1
    if n <= 0:
        none = np.zeros(0, np.int64)
        return Runs(none, none, none.astype(np.uint64), none, sums, none)
    low = grams = mixed((sums[GRAM:] - sums[:-GRAM]) * down[:len(data) - GRAM + 1])
    width = 1
    while width < SPAN:  # low[i] is the least hash of the next ``width`` parts
        step = min(width, SPAN - width)
        low = np.minimum(low[:-step], low[step:])
        width += step
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    starts = np.flatnonzero(offsets[text + 1] - np.arange(n) >= LENGTH)
    if not len(starts):
        return Runs(starts, starts, low[:0], starts, sums, low)
    new = np.append(True, (low[starts[1:]] != low[starts[:-1]]) | (np.diff(starts) != 1))
    place = np.arange(len(new))
    new |= (place - np.maximum.accumulate(np.where(new, place, 0))) % SPAN == 0  # runs that hold their signature often
    at = np.flatnonzero(new)
    # Least hashes are small numbers; mixed again, they spread over all shards.
    return Runs(starts[at], starts[np.append(at[1:], len(starts)) - 1], mixed(low[starts[at]]), text[starts[at]], sums, grams)


def first_of_each(keys: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by key, document and start; and where in that order each key begins."""
    order = np.lexsort((starts, docs, keys))
    sorted_keys = keys[order]
    return order, np.flatnonzero(np.append(True, sorted_keys[1:] != sorted_keys[:-1])) if len(keys) else np.zeros(0, np.int64)


def _rows(keys: np.ndarray, docs: np.ndarray, starts: np.ndarray, signatures: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    """Pack the first two places of every key (enough to know that it repeats), one row per shard."""
    order, at = first_of_each(keys, docs, starts)
    second = at[np.diff(np.append(at, len(keys))) > 1] + 1
    keep = order[np.sort(np.concatenate([at, second]))]
    keys = keys[keep]
    cuts = np.append(np.searchsorted(keys, bounds), len(keys))
    full = np.flatnonzero(np.diff(cuts))
    packed = [pa.array([pack(values[cuts[i]:cuts[i + 1]]) for i in full], pa.binary()) for values in (keys, docs[keep], starts[keep], signatures[keep])]
    return pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), *packed], ["shard", "keys", "docs", "starts", "signatures"])


def _places(rows: DataFrame, choose: Callable[[], Callable], bounds: np.ndarray) -> DataFrame:
    """Packed places of the keys that ``choose()`` takes from each block of texts."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys_of, parts, size = choose(), [], 0
        for batch in batches:
            docs = batch.column(0).to_numpy()
            for first, _, data, offsets in blocks(batch.column(1)):
                runs = find_runs(data, offsets)
                keys, text, start, signature = keys_of(runs, docs[first:], offsets)
                parts.append((keys, docs[first + text], start - offsets[text], signature))
                size += len(keys)
                if size > 2_000_000:
                    yield _rows(*map(np.concatenate, zip(*parts, strict=True)), bounds)
                    parts, size = [], 0
        if parts:
            yield _rows(*map(np.concatenate, zip(*parts, strict=True)), bounds)

    return rows.mapInArrow(scan, PACKED)


def _save_firsts(folder: str, name: str, keys: np.ndarray, docs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Save the keys that occur more than once, with their first place; returns ``first_of_each`` and how many were saved."""
    order, at = first_of_each(keys, docs, starts)
    again = order[at[np.diff(np.append(at, len(keys))) > 1]]
    for kind, values in (("keys", keys), ("doc", docs), ("start", starts)):
        save(folder, f"{name}.{kind}", values[again])
    return order, at, len(again)


def _pieces(rows: DataFrame, choose: Callable[[], Callable], bounds: np.ndarray) -> DataFrame:
    """Packed runs with their bytes, dealt by signature, and single windows, dealt by hash.

    ``choose()`` tells for the runs of a block which to send whole and which window by window.
    """
    def packed(keys: np.ndarray, docs: np.ndarray, starts: np.ndarray, sizes: np.ndarray, data: np.ndarray) -> pa.RecordBatch:
        order = np.argsort(keys, kind="stable")
        data = data[spread((np.cumsum(sizes) - sizes)[order], sizes[order])]
        keys, docs, starts, sizes = keys[order], docs[order], starts[order], sizes[order]
        cuts, ends = np.append(np.searchsorted(keys, bounds), len(keys)), np.append(0, np.cumsum(sizes))
        full = np.flatnonzero(np.diff(cuts))
        columns = [pa.array([pack(v[cuts[i]:cuts[i + 1]]) for i in full], pa.binary()) for v in (keys, docs, starts, sizes)]
        texts = pa.array([data[ends[cuts[i]]:ends[cuts[i + 1]]].tobytes() for i in full], pa.binary())
        return pa.RecordBatch.from_arrays([pa.array(full.astype(np.int32)), *columns, texts], ["shard", "keys", "docs", "starts", "sizes", "data"])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen_of, parts, size = choose(), [], 0
        for batch in batches:
            docs = batch.column(0).to_numpy()
            for first, _, data, offsets in blocks(batch.column(1)):
                runs = find_runs(data, offsets)
                whole, single = map(np.flatnonzero, chosen_of(runs, docs[first:], offsets))
                length = (runs.last - runs.first + LENGTH)[whole]
                start, text = runs.windows(single)
                order, at = first_of_each(keys := string_hashes(runs.sums, start, start + LENGTH), docs[first + text], start)
                start, text, keys = (v[order[np.unique(np.append(at, np.minimum(at + 1, len(order) - 1)))]] if len(order) else v for v in (start, text, keys))
                parts.append((np.append(runs.signature[whole], keys), docs[first + np.append(runs.text[whole], text)],
                              np.append(runs.first[whole] - offsets[runs.text[whole]], start - offsets[text]),
                              np.append(length, np.zeros(len(start), np.int64)), data[spread(runs.first[whole], length)]))
                size += length.sum() + 24 * len(start)
                if size > 1 << 22:
                    yield packed(*map(np.concatenate, zip(*parts, strict=True)))
                    parts, size = [], 0
        if parts:
            yield packed(*map(np.concatenate, zip(*parts, strict=True)))

    return rows.mapInArrow(scan, PIECES)


def _repeats_of_shard(folder: str, table: pa.Table) -> pa.Table:
    """Save the repeated windows of a shard with their first places; returns their number and the maximal repeats."""
    shard, hashes, pieces, texts = table["shard"][0].as_py(), [], [], []
    for row in table.to_batches(max_chunksize=1):
        keys, docs, starts, sizes = (unpack(row[c][0].as_py()).astype(kind) for c, kind in
                                     (("keys", np.uint64), ("docs", np.int64), ("starts", np.int64), ("sizes", np.int64)))
        data = np.frombuffer(row["data"][0].as_py(), np.uint8)
        sums, begin, n = running_sums(data), np.cumsum(sizes) - sizes, np.maximum(sizes - LENGTH + 1, 1)
        at, found, whole = spread(begin, n), np.repeat(keys, n), np.repeat(sizes > 0, n)
        found[whole] = string_hashes(sums, at[whole], at[whole] + LENGTH)
        hashes.append(found)
        pieces.append((docs, starts, sizes, n, string_hashes(sums, begin, begin + sizes)))
        texts.append(data)
    docs, starts, sizes, n, run = map(np.concatenate, zip(*pieces, strict=True))
    data, keys = np.concatenate(texts), np.concatenate(hashes)
    del texts, hashes

    # Everything else is looked at for windows that occur more than once only.
    twice = np.sort(keys)
    twice = twice[1:][twice[1:] == twice[:-1]]
    several = np.zeros(len(keys), bool)
    for i in range(0, len(keys) if len(twice) else 0, 1 << 20):
        part = keys[i:i + (1 << 20)]
        several[i:i + (1 << 20)] = twice[np.minimum(np.searchsorted(twice, part), len(twice) - 1)] == part
    window = np.flatnonzero(several)
    keys, begin = keys[window], np.cumsum(n) - n
    piece = np.searchsorted(begin, window, "right") - 1
    offset = window - begin[piece]
    del several, window, twice
    order, first, n_saved = _save_firsts(folder, f"windows-{shard}", keys, docs[piece], starts[piece] + offset)

    # Suffixes that may begin a maximal repeat: not all after the same byte.
    at = (np.cumsum(sizes) - sizes)[piece] + offset
    left = np.where(offset > 0, data[at - 1].astype(np.int16), -1) if len(data) else np.full(len(at), -1)
    times = np.diff(np.append(first, len(order)))
    low, high = (f.reduceat(left[order], first) if len(first) else left for f in (np.minimum, np.maximum))
    usable = np.repeat(((low < 0) | (low != high)) & (sizes[piece[order[first]]] > 0), times)
    group, order = np.repeat(np.arange(len(first)), times)[usable], order[usable]
    place = docs[piece[order]], (starts[piece] + offset)[order]
    new = np.append(True, (group[1:] != group[:-1]) | (place[0][1:] != place[0][:-1]) | (place[1][1:] != place[1][:-1]))[:len(order)]  # not a repeated row
    group, order = group[new], order[new]
    members, begins = [], np.flatnonzero(np.append(True, group[1:] != group[:-1])[:len(group)])
    cuts = np.unique(np.append(begins[np.searchsorted(begins, np.arange(0, len(group), 100_000))[:-1]], [0, len(group)]))
    for a, b in zip(cuts, cuts[1:], strict=False):
        some = order[a:b]
        found = maximal_repeats(data, at[some], sizes[piece[some]] - offset[some] - LENGTH, left[some], group[a:b], LENGTH)
        order[a:b] = some = some[found.order]
        passage = passage_hashes(data, at[some[found.first]], found.length)
        members.append((passage.view(np.int64), found.length, found.first + a, found.last + a))
    suffix = np.arange(len(order)), run[piece[order]].view(np.int64), docs[piece[order]], starts[piece[order]], offset[order]
    strings = [np.concatenate(c) for c in zip(*members, strict=True)] or [np.zeros(0, np.int64)] * 4

    def rows(names: str, columns: list[np.ndarray]) -> pa.Table:
        columns = dict(zip(names.split(), columns, strict=True))
        n = len(next(iter(columns.values())))
        return pa.table({name: pa.array(columns[name], pa.int64()) if name in columns else pa.nulls(n, pa.int64()) for name in
                         (part.split()[0] for part in FOUND.split(", ")[1:])}).add_column(0, "shard", pa.array(np.full(n, shard), pa.int32()))

    return pa.concat_tables([rows("size", [np.array([n_saved])]), rows("passage length first last", strings), rows("place run doc_id run_start offset", suffix)])


def _is_earlier(table: Sharded, keys: np.ndarray, docs: np.ndarray, starts: np.ndarray, opened: dict, dealt: np.ndarray | None = None) -> np.ndarray:
    at = table.find(keys, opened, dealt)
    doc, start = table.values("doc", np.uint64, at, opened).astype(np.int64), table.values("start", np.uint64, at, opened).astype(np.int64)
    return (at >= 0) & ((doc < docs) | (doc == docs) & (start < starts))


def _table(folder: str, name: str, bounds: np.ndarray, made: pa.Table) -> Sharded:
    sizes = np.zeros(len(bounds), np.int64)
    sizes[made["shard"].to_numpy()] = made["size"].to_numpy()
    return Sharded(folder, name, bounds, sizes)


class Index(NamedTuple):
    """What occurs more than once: whole runs, and windows of different runs, with first places; and the maximal repeats."""

    runs: Sharded
    several: Sharded
    crowded: Sharded
    windows: Sharded
    members: DataFrame | None

    def classify(self, runs: Runs, docs: np.ndarray, offsets: np.ndarray, opened: dict) -> tuple[np.ndarray, np.ndarray]:
        """Runs that occurred earlier as a whole, and other runs with windows that may have."""
        earlier = _is_earlier(self.runs, runs.whole(), docs[runs.text], runs.first - offsets[runs.text], opened)
        maybe = ~earlier & (self.several.find(runs.signature, opened) >= 0)
        alone = np.flatnonzero(~earlier & ~maybe)
        maybe[alone] = runs.loops(alone)
        return earlier, maybe

    def windows_of(self, runs: Runs, chosen: np.ndarray, opened: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Start, text number and hash of every window of the chosen runs, and the values that dealt them to shards."""
        start, text = runs.windows(chosen)
        keys = string_hashes(runs.sums, start, start + LENGTH)
        signature = runs.signature[chosen]
        times = (runs.last - runs.first + 1)[chosen]
        return start, text, keys, np.where(np.repeat(self.crowded.find(signature, opened) >= 0, times), keys, np.repeat(signature, times))


def _rows_of(docs: DataFrame, key: str, text: str) -> DataFrame:
    return docs.select(F.coalesce(F.col(key).cast("long"), F.lit(LAST_KEY)).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))


def text_shards(size: int) -> np.ndarray:
    """Bounds of shards for ``size`` bytes of text. One task works on all windows of a shard, which take many times
    the memory of their bytes, so a shard gets the windows of about 16 MB."""
    return shard_bounds(1 << 64, size // 8)


def _index(rows: DataFrame) -> Index:
    """The first two passes."""
    folder = shared_folder(rows.sparkSession, "repeats")
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bounds = text_shards(size)

    def all_runs() -> Callable:
        return lambda runs, docs, offsets: (runs.whole(), runs.text, runs.first, runs.signature)

    def run_shard(table: pa.Table) -> pa.Table:
        keys, docs, starts, signatures = (np.concatenate([unpack(x.as_py()) for x in table[c]]) for c in ("keys", "docs", "starts", "signatures"))
        shard = table["shard"][0].as_py()
        order, at, n = _save_firsts(folder, f"runs-{shard}", keys, docs.astype(np.int64), starts)
        signatures = np.sort(signatures[order[at]])
        cuts = np.append(np.searchsorted(signatures, bounds), len(signatures))
        return pa.table({"own": pa.array([shard] * len(bounds), pa.int32()), "size": [n] * len(bounds), "shard": pa.array(range(len(bounds)), pa.int32()),
                         "keys": pa.array([pack(signatures[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)], pa.binary())})

    def signature_shard(table: pa.Table) -> pa.Table:
        found, times = np.unique(np.concatenate([unpack(k.as_py()) for k in table["keys"]]), return_counts=True)
        shard = table["shard"][0].as_py()
        save(folder, f"signatures-{shard}.keys", found[times > 1])
        save(folder, f"crowded-{shard}.keys", found[times > CROWDED])
        return pa.table({"shard": table["shard"][:1], "size": [int((times > 1).sum())], "crowded": [int((times > CROWDED).sum())]})

    distinct = stored(_places(rows, all_runs, bounds).groupBy("shard").applyInArrow(run_shard, "own int, size long, shard int, keys binary"), "runs")
    runs = _table(folder, "runs", bounds, distinct.select(F.col("own").alias("shard"), "size").distinct().toArrow())
    signatures = distinct.select("shard", "keys").groupBy("shard").applyInArrow(signature_shard, "shard int, size long, crowded long").toArrow()
    crowded = _table(folder, "crowded", bounds, signatures.select(["shard", "crowded"]).rename_columns(["shard", "size"]))
    index = Index(runs, _table(folder, "signatures", bounds, signatures), crowded, runs, None)

    def different_runs() -> Callable:
        opened: dict = {}

        def choose(runs: Runs, docs: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            maybe = index.classify(runs, docs, offsets, opened)[1]
            single = maybe & (crowded.find(runs.signature, opened) >= 0)
            return maybe & ~single, single

        return choose

    found = stored(_pieces(rows, different_runs, bounds).groupBy("shard").applyInArrow(lambda table: _repeats_of_shard(folder, table), FOUND), "repeats")
    windows = _table(folder, "windows", bounds, found.filter("size is not null").select("shard", "size").toArrow())
    # A suffix belongs to every interval around it, so the two are stored apart and joined only where they are listed.
    strings = found.filter("passage is not null").select("shard", "passage", "length", F.explode(F.sequence("first", "last")).alias("place"))
    suffixes = found.filter("place is not null").select("shard", "place", "run", "doc_id", "run_start", "offset")
    return index._replace(windows=windows, members=strings.join(suffixes, ["shard", "place"]))


def repeat_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """All places of every repeated string: ``passage`` (its hash), ``length``, ``doc_id`` and ``start`` in bytes.

    Strings are as long as they can be within a run, so a long passage is listed as the runs it consists of.
    Strings of crowded signatures are listed window by window.
    """
    rows = _rows_of(docs, key, text)
    index = _index(rows)
    tables = index._replace(members=None)

    def repeated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened: dict = {}
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for first, _, data, offsets in blocks(batch.column(1)):
                runs = find_runs(data, offsets)
                again, crowded = tables.runs.find(runs.whole(), opened) >= 0, tables.crowded.find(runs.signature, opened) >= 0
                at, single = np.flatnonzero(again & ~crowded), np.flatnonzero(crowded)
                start, text, windows, dealt = tables.windows_of(runs, single, opened)
                listed = np.repeat(again[single], (runs.last - runs.first + 1)[single]) \
                    | (tables.windows.find(windows, opened, dealt) >= 0)
                start, text = np.append(runs.first[at], start[listed]), np.append(runs.text[at], text[listed])
                size = np.append((runs.last - runs.first + LENGTH)[at], np.full(listed.sum(), LENGTH))
                values = string_hashes(runs.sums, start, start + size).view(np.int64), size, keys[first + text], start - offsets[text]
                yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in values], ["run", "size", "doc_id", "run_start"])

    copies = rows.mapInArrow(repeated, "run long, size long, doc_id long, run_start long")
    place = ["passage", "length", "doc_id", (F.col("run_start") + F.col("offset")).alias("start")]
    found = copies.select(F.col("run").alias("passage"), F.col("size").alias("length"), "doc_id", F.col("run_start").alias("start")) \
        .unionByName(index.members.select(*place)) \
        .unionByName(index.members.select("passage", "length", "run", "offset").join(copies, "run").select(*place)).distinct()
    several = found.groupBy("passage").agg(F.count("*").alias("n")).filter("n > 1")
    return found.join(several, "passage", "left_semi").withColumn("doc_id", F.when(F.col("doc_id") != LAST_KEY, F.col("doc_id")))


def remove_repeats(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document row: ``doc_id``, ``kept`` (the remaining bytes) and the removed ``spans`` (byte
    offsets, end exclusive)."""
    rows = _rows_of(docs, key, text)
    index = _index(rows)._replace(members=None)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened: dict = {}
        kind = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for first, last, data, offsets in blocks(batch.column(1)):
                runs = find_runs(data, offsets)
                earlier, maybe = index.classify(runs, keys[first:], offsets, opened)
                start, text, windows, dealt = index.windows_of(runs, np.flatnonzero(maybe), opened)
                again = _is_earlier(index.windows, windows, keys[first + text], start - offsets[text], opened, dealt)
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, np.concatenate([runs.first[earlier], start[again]]), 1)
                np.add.at(change, np.concatenate([runs.last[earlier], start[again]]) + LENGTH, -1)
                removed = np.cumsum(change[:-1]) > 0
                kept, spans = [], []
                for a, b in zip(offsets, offsets[1:], strict=False):
                    edges = np.flatnonzero(np.diff(removed[a:b].astype(np.int8), prepend=0, append=0)).tolist() if b > a else []
                    spans.append([{"start": x, "end": y} for x, y in zip(edges[::2], edges[1::2], strict=True)])
                    kept.append(data[a:b][~removed[a:b]].tobytes())
                yield pa.RecordBatch.from_arrays([batch.column(0)[first:last], pa.array(kept, pa.binary()), pa.array(spans, kind)], ["doc_id", "kept", "spans"])

    found = rows.mapInArrow(cut, "doc_id long, kept binary, spans array<struct<start:long,end:long>>")
    return found.withColumn("doc_id", F.when(F.col("doc_id") != LAST_KEY, F.col("doc_id")))

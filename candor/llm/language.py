"""Language identification by compression.

Each language gets a Zstandard dictionary of raw sample text. A text is compressed once with every
dictionary; the one that makes it smallest names the language. When the runner-up is nearly as small,
the prediction is marked as rejected.

The dictionaries are made from a bounded sample: about ``SAMPLE_DOCS`` labelled documents per language,
drawn by hash, each with its first ``DICTIONARY_BYTES`` / 16 characters, of which ``DICTIONARY_BYTES`` per
language are kept. Of languages that compress a text equally well, the first by name is chosen. A text is compressed in pieces of
``PIECE_BYTES``, so that every part of a long text is compared with the dictionary and not only with
what came before it, and in lower case. A null text, or one without a letter, gets ``UNKNOWN`` and score 0.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
SAMPLE_DOCS = 200
DICTIONARY_BYTES = 96 * 1024
PIECE_BYTES = 8 * 1024
LEVEL = 9
MIN_MARGIN = 0.01


def learn_dictionaries(labelled: DataFrame, seed: int = 11, text: str = "text", lang: str = "lang") -> dict[str, bytes]:
    """Sample text per language, at most ``DICTIONARY_BYTES``.

    Documents are drawn by the hash of their text with a probability that leaves about ``SAMPLE_DOCS``
    per language, so no language is ever gathered or sorted as a whole.
    """
    rows = labelled.select(F.col(lang).alias("lang"), F.col(text).alias("text")).filter("lang is not null and text rlike '\\\\p{L}'")
    counts = {r["lang"]: r["n"] for r in rows.groupBy("lang").agg(F.count("*").alias("n")).collect()}
    if not counts:
        return {}
    share = F.create_map(*[F.lit(x) for name, n in counts.items() for x in (name, min(1.0, SAMPLE_DOCS / n))])
    draw = F.pmod(F.xxhash64(F.lit(seed), "text"), F.lit(1 << 30)) / float(1 << 30)
    drawn = rows.filter(draw <= F.element_at(share, F.col("lang")))
    part = F.substring("text", 1, DICTIONARY_BYTES // 16)
    samples: dict[str, list[str]] = {}
    for row in drawn.select("lang", part.alias("part"), draw.alias("draw")).distinct().orderBy("lang", "draw", "part").collect():
        samples.setdefault(row["lang"], []).append(row["part"])
    return {name: "\n".join(samples.get(name, [])).lower().encode()[:DICTIONARY_BYTES] for name in sorted(counts)}


def compressed_sizes(text: str, compressors: dict[str, zstandard.ZstdCompressor]) -> dict[str, int]:
    """Bytes that the whole text takes with each language's dictionary."""
    data = text.lower().encode("utf-8", "replace")
    pieces = [data[at:at + PIECE_BYTES] for at in range(0, len(data), PIECE_BYTES)]
    return {name: sum(len(c.compress(piece)) for piece in pieces) for name, c in compressors.items()}


def _judge(text: str | None, compressors: dict[str, zstandard.ZstdCompressor]) -> tuple[str, float, bool]:
    if not compressors or text is None or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0, True
    sizes = sorted((size, name) for name, size in compressed_sizes(text, compressors).items())
    least, best = sizes[0]
    margin = (sizes[1][0] - least) / sizes[1][0] if len(sizes) > 1 else 1.0
    # Each byte saved makes the best language more likely than another by a constant factor.
    score = 1 / sum(math.exp(-min(700.0, (size - least) / 2)) for size, _ in sizes)
    return best, score, margin < MIN_MARGIN


def identify(texts: Column, dictionaries: dict[str, bytes]) -> Column:
    """A struct per text: ``lang``, ``score`` from 0 to 1, and ``rejected`` where the margin is narrow."""
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())])

    @F.arrow_udf("lang string, score double, rejected boolean")
    def judge(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = {}
        for name, data in dictionaries.items():
            raw = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(level=LEVEL)
            compressors[name] = zstandard.ZstdCompressor(dict_data=raw, write_content_size=False, write_checksum=False)
        for batch in batches:
            yield pa.array([dict(zip(("lang", "score", "rejected"), _judge(t.as_py(), compressors), strict=True)) for t in batch], kind)

    return judge(texts)

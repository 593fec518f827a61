"""Maximal repeats and their places against plain searches in made-up texts."""

from __future__ import annotations

import random

import numpy as np
import pytest

from candor.llm import language_model, repeats
from candor.llm.suffix_intervals import maximal_repeats


def test_maximal_repeats_of_a_short_string():
    rng = random.Random(4)
    for _ in range(60):
        text, length = "".join(rng.choices("ab", k=rng.randint(2, 40))), 2
        starts = np.arange(len(text) - length + 1)
        group = np.unique([text[i:i + length] for i in starts], return_inverse=True)[1]
        left = np.array([-1, *map(ord, text[:-1])])[:len(starts)]
        found = maximal_repeats(np.frombuffer(text.encode(), np.uint8), starts, len(text) - length - starts, left, group, length)
        got = {text[p[0]:p[0] + n]: sorted(p) for n, p in
               ((n, starts[found.order[a:b + 1]].tolist()) for n, a, b in zip(found.length, found.first, found.last, strict=True))}
        expected = {}
        for i in starts:
            for end in range(i + length, len(text) + 1):
                part = text[i:end]
                places = [j for j in range(len(text)) if text.startswith(part, j)]
                before, after = ({text[j] if 0 <= j < len(text) else j for j in around} for around in ([p - 1 for p in places], [p + len(part) for p in places]))
                if len(places) > 1 and len(before) > 1 and len(after) > 1:
                    expected[part] = places
        assert got == expected


def test_long_overlapping_passages_are_hashed_in_parts(monkeypatch):
    monkeypatch.setattr(repeats, "HASHED", 1000)
    data, largest, sums = np.random.default_rng(5).integers(0, 256, 900, dtype=np.uint8), [], repeats.running_sums
    start = np.arange(700)
    size = 100 + start % 77
    expected = [repeats.string_hashes(sums(data[a:a + n]), np.array([0]), np.array([n]))[0] for a, n in zip(start, size, strict=True)]
    monkeypatch.setattr(repeats, "running_sums", lambda part: largest.append(len(part)) or sums(part))
    assert repeats.passage_hashes(data, start, size).tolist() == expected
    assert max(largest) < 1000 + 200
    assert repeats.passage_hashes(data, start[:0], size[:0]).tolist() == []


@pytest.mark.parametrize("crowded", [10_000, 2])
def test_groups_hold_all_places_and_cover_what_is_removed(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    monkeypatch.setattr(language_model, "SHARD_KEYS", 200)  # several shards
    rng = random.Random(11)
    passages = ["".join(rng.choices("abcdefgh ", k=rng.randint(90, 400))) for _ in range(6)]
    texts = ["".join(rng.choice([p, p[:rng.randint(60, 200)], "".join(rng.choices("xyz ", k=30))]) for p in rng.choices(passages, k=5)) for _ in range(40)]
    texts += [texts[3], "", None, "short", passages[0] * 3]
    df = spark.createDataFrame([*enumerate(texts), (3, texts[3])], "doc_id long, text string")
    groups: dict = {}
    for r in repeats.repeat_groups(df).collect():
        groups.setdefault((r["passage"], r["length"]), []).append((r["doc_id"], r["start"]))
    covered = [set() for _ in texts]
    for (_, length), places in groups.items():
        places.sort()
        doc, start = places[0]
        string = texts[doc][start:start + length]
        assert places == [(d, i) for d, t in enumerate(texts) for i in range(len(t or "")) if t.startswith(string, i)] and len(places) > 1
        for d, i in places[1:]:
            covered[d].update(range(i, i + length))
    seen, gone = set(), [set() for _ in texts]
    for d, t in enumerate(texts):
        for i in range(len(t or "") - 99):
            if t[i:i + 100] in seen:
                gone[d].update(range(i, i + 100))
            seen.add(t[i:i + 100])
    assert covered == gone
    for r in repeats.remove_repeats(df).collect():
        assert {i for s in r["spans"] for i in range(s["start"], s["end"])} == gone[r["doc_id"]]


def test_a_shard_gets_the_windows_of_few_bytes():
    for size in (100_000_000, 500_000_000, 30_000_000_000):
        assert size / len(repeats.text_shards(size)) <= 1 << 24

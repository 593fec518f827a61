"""Find secrets: fixed patterns, and credential values that are hard to guess.

Three patterns find assigned credentials (``assign``), cloud access keys (``access``) and long
hexadecimal strings (``hex``). A value that stands where a credential is expected, but that no pattern
covers, is priced by the number of guesses an attacker needs: the cheapest way to cut it into known
words, dates, repeats, keyboard walks and brute-force spans. Values that cost at least
``MIN_LOG10_GUESSES`` are reported as ``guess``; placeholders such as ``changeme2024`` stay.

Known words are those that guessing tools try first and the words that stand in most texts of the corpus,
at most ``MOST_WORDS`` (``learn_words``). A word's cost is its rank. What stands where a credential is
expected is not counted, so a password in many copies of a text does not become a known word. Scripts
without spaces between words have few known words; there a whole phrase may be reported.

Offsets are code points of the whole text, end exclusive. A null text has no spans. Rows are scanned
one by one, so repeated rows give repeated results.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from candor.llm.stored import stored

MIN_LOG10_GUESSES = 11.0
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "guess")

ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
# Where people write credentials: a name with a separator or "is", "Bearer", or the user part of an address. Further
# words may be joined to the name by _, - or . on both sides, as in DB_PASS or secret_access_key. The search goes on
# at the next name in such a chain, so each part is read once. A value after a name ends at white space, a quote or a
# tag; one in an address also at the @ before the host.
NAME = r"(?ai:passwords?|passwd|pwd|pass|passphrase|passcode|secret|token|api[_ -]?key|credentials?|bearer|private[_-]?key)(?![^\W_])"
CONTEXT = re.compile(
    rf"""(?:(?<![^\W_]){NAME}(?:[_.-]++(?!{NAME})[^\W_]++)*+["']?\x20*(?:[:=]|=>|\x20is\x20)\x20*["']?(?:(?ai:bearer)\x20+)?"""
    r"""|(?<![^\W_])(?ai:bearer)\x20+["']?)((?:[^\s"'<]|<(?!/?[A-Za-z][A-Za-z0-9]*(?:\s[^<>]*)?/?>)){6,})|://[^\s:/@]{1,64}:([^\s"'<>@]{6,})""")
# Every match of ASSIGN or CONTEXT holds one of these. One fast pass tells which texts need the slower patterns.
HINT = r"(?i)pass|pwd|secret|token|api|credential|bearer|private|://"

# Words that guessing tools try first, most common first.
COMMON_WORDS = """password admin welcome letmein qwerty monkey dragon master login secret changeme example test
default guest user root pass token love hello summer winter spring autumn football baseball sunshine princess
shadow superman batman company office server database backup temp demo sample your here insert placeholder
none null true false required optional string value key api the and for with from this that""".split()
WORD_COST = {word: math.log10(rank + 2) for rank, word in enumerate(COMMON_WORDS)}
LETTERS = re.compile(r"[^\W\d_]+")
LONGEST_WORD = 24
MOST_WORDS = 1 << 16
MIN_TEXTS = 5
LEET = str.maketrans("013457@$", "oieastas")
KEY_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
NEXT_KEYS = {(a, b) for row in KEY_ROWS for a, b in [*zip(row, row[1:], strict=False), *zip(row[1:], row, strict=False)]} | {
    (a, b) for upper, lower in zip(KEY_ROWS, KEY_ROWS[1:], strict=False) for x, y in [*zip(upper, lower, strict=False)] for a, b in ((x, y), (y, x))}
DATE = re.compile(r"(?:19|20)\d\d(?:([-/.]?)(?:0[1-9]|1[0-2])\1(?:0[1-9]|[12]\d|3[01]))?|(?:0[1-9]|[12]\d|3[01])([-/.]?)(?:0[1-9]|1[0-2])\2(?:19|20)\d\d")
DATE_COST = {4: math.log10(150), 8: math.log10(150 * 366), 10: math.log10(150 * 366 * 4)}


def _class_size(ch: str) -> int:
    return 10 if ch.isdigit() else 26 if ch.isalpha() else 33


def _run_ends(text: str, linked) -> list[int]:
    """For each position, the end of the longest run from it whose neighbours are linked."""
    ends = list(range(1, len(text) + 1))
    for i in range(len(text) - 2, -1, -1):
        if linked(text[i], text[i + 1]):
            ends[i] = ends[i + 1]
    return ends


def learn_words(docs: DataFrame, text: str = "text") -> dict[str, float]:
    """The log10 cost of each known word: the common ones, and those that stand in most texts of ``docs``.

    Every text is counted. Words of 3 to ``LONGEST_WORD`` letters in at least ``MIN_TEXTS`` texts are ranked, and
    the first ``MOST_WORDS`` at most are kept. Needs ``spark.checkpoint.dir``.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n: Counter[str] = Counter()
            for value, named in zip(batch.column(0), _hinted(batch.column(0)), strict=True):
                prose = value.as_py() or ""
                if named:
                    prose = CONTEXT.sub(" ", ASSIGN.sub(" ", prose))
                n.update({word for word in LETTERS.findall(prose.lower()) if 3 <= len(word) <= LONGEST_WORD})
            yield pa.RecordBatch.from_arrays([pa.array(n.keys(), pa.string()), pa.array(n.values(), pa.int64())], ["word", "n"])

    counts = docs.select(text).mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    # Whole classes of about equal frequency are kept, so that no task has to sort all words.
    ranked = stored(counts.filter(F.col("n") >= MIN_TEXTS).withColumn("level", F.floor(16 * F.log2("n")).cast("int")), "words")
    least, total = None, 0
    for level, n in sorted(ranked.groupBy("level").count().collect(), reverse=True):
        total += n
        if total > MOST_WORDS:
            break
        least = level
    if least is None:
        return dict(WORD_COST)
    frequent = sorted(ranked.filter(F.col("level") >= least).select("n", "word").collect(), key=lambda r: (-r["n"], r["word"]))
    learned = {r["word"]: math.log10(rank + 2) for rank, r in enumerate(frequent)}
    return learned | {word: min(cost, learned.get(word, cost)) for word, cost in WORD_COST.items()}


def _hinted(texts: pa.Array) -> list[bool]:
    """Which texts ``ASSIGN`` or ``CONTEXT`` may match."""
    return pc.match_substring_regex(texts, HINT).fill_null(False).to_pylist()


def log10_guesses(value: str, words: Mapping[str, float] = WORD_COST) -> float:
    """Least log10 number of guesses over all ways to cut ``value`` into spans.

    best[i] is the cost of the first i characters; every span adds its own guesses. From each start
    only the longest repeat and the longest keyboard walk are followed, and words and dates have a
    bounded length, so the work grows in proportion to the value.
    """
    low = "".join(ch.lower() if len(ch.lower()) == 1 else ch for ch in value)
    plain = low.translate(LEET)
    n = len(value)
    repeats = _run_ends(low, lambda a, b: a == b)
    walks = _run_ends(low, lambda a, b: (a, b) in NEXT_KEYS)
    best = [0.0] + [math.inf] * n
    for i in range(n):
        here = best[i]
        one = math.log10(_class_size(value[i]))
        spans = [(i + 1, one)]
        spans += [(end, one + math.log10(end - i)) for end in (repeats[i],) if end - i >= 3]
        spans += [(end, math.log10(47 * 4 * (end - i))) for end in (walks[i],) if end - i >= 3]
        for j in range(i + 3, min(n, i + LONGEST_WORD) + 1):
            cost = min(words.get(low[i:j], math.inf), words.get(plain[i:j], math.inf) + 0.5)
            spans.append((j, cost + 0.3 * (value[i:j] != low[i:j])))
        spans += [(i + size, cost) for size, cost in DATE_COST.items() if i + size <= n and DATE.fullmatch(value, i, i + size)]
        for end, cost in spans:
            best[end] = min(best[end], here + cost)
    return best[n]


def _uncovered(start: int, end: int, covered: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The parts from ``start`` to ``end`` that no sorted span covers."""
    parts = []
    for a, b in covered:
        if a < end and start < b:
            parts += [(start, a)] if start < a else []
            start = b
    return [*parts, (start, end)] if start < end else parts


def _spans(text: str, words: Mapping[str, float], named: bool, min_guesses: float = MIN_LOG10_GUESSES) -> list[tuple[int, int, int]]:
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8] if named else []
    found += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    covered = sorted((a, b) for a, _, b in found)
    for m in CONTEXT.finditer(text) if named else ():
        start, end = m.span(m.lastindex)
        while end > start and text[end - 1] in ".,;:!?)":
            end -= 1
        rest = _uncovered(start, end, covered)
        if rest and log10_guesses(text[start:end], words) >= min_guesses:
            found += [(a, 3, b) for a, b in rest]
    return sorted(found)


def secret_spans(texts: Column, words: Mapping[str, float] = WORD_COST) -> Column:
    """The secrets of each text as structs of kind, start and end, sorted by start, then by kind.

    ``words`` comes from ``learn_words``; without it, ordinary words cost as much as random letters.
    """
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    @F.arrow_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(batch: pa.Array) -> pa.Array:
        return pa.array([[{"kind": KINDS[k], "start": a, "end": b} for a, k, b in _spans(t.as_py() or "", words, named)]
                         for t, named in zip(batch, _hinted(batch), strict=True)], kind)

    return scan(texts)


def span_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def redacted(text: Column, spans: Column, mark: str = "<secret>") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""
    start = F.struct(F.lit("").alias("out"), F.lit(0).alias("at"))

    def step(done: Column, s: Column) -> Column:
        before = F.substring(text, done["at"] + 1, F.greatest(s["start"] - done["at"], F.lit(0)))
        return F.when(s["start"] >= done["at"], F.struct(F.concat(done["out"], before, F.lit(mark)).alias("out"), s["end"].alias("at"))) \
                .otherwise(F.struct(done["out"].alias("out"), F.greatest(done["at"], s["end"]).alias("at")))

    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(spans, start, step, lambda done: F.concat(done["out"], F.substring(text, done["at"] + 1, F.char_length(text)))))

"""Quality rules as a ledger of failure bits.

Every rule is evaluated once per document. The ledger stores the measurements and one bit per failed
rule, so a policy (a versioned set of rules) is applied, changed or ablated with bitwise operations,
without reading the texts again. Only built-in column functions are used.

A word is a run of characters other than the six ASCII white-space characters. A null text has no
words, so it fails ``too_few_words``. Rows are judged one by one: repeated rows give repeated rows.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHITE_SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


@dataclass(frozen=True)
class Rule:
    """A named test over the measurement columns; true means that the document fails it."""

    name: str
    fails: str


# Bit i of ``fail_bits`` belongs to rule i. Append new rules; never reorder, or stored ledgers change meaning.
RULES = (
    Rule("too_few_words", "n_words < 50"),
    Rule("repeated_phrases", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "100 * n_symbols > 30 * n_words"),
    Rule("repeated_lines", "n_dup_lines >= 3 and 100 * n_dup_lines > 30 * n_lines"),
    Rule("capitals", "100 * n_capitals > 50 * word_chars"),
    Rule("word_length", "word_chars > 25 * n_words"),
)


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules: a document that fails any of them is rejected."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        known = {rule.name: bit for bit, rule in enumerate(RULES)}
        return sum(1 << known[name] for name in set(self.rules))


BASE_POLICY = Policy("base-1", ("too_few_words", "repeated_phrases"))
DEFAULT_POLICY = Policy("default-1", tuple(rule.name for rule in RULES))


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def measured(docs: DataFrame, text: str = "text", prefix: str = "") -> DataFrame:
    """Add the measurement columns, each name preceded by ``prefix``, to every row of ``docs``.

    ``n_repeat_words`` counts the words that lie in a three-word window found at least twice in the
    document. Windows are compared by 64-bit hash, sorted with their positions, so the cost is
    n log n in the document's length.
    """
    def name(column: str) -> str:
        return f"{prefix}{column}"

    def col(column: str) -> Column:
        return F.col(name(column))

    def counted(matching: str) -> Column:
        return (F.char_length(whole) - F.char_length(_without(whole, matching))).cast("long")

    whole = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(whole, F.lit(WHITE_SPACE))
    own = docs.columns
    # Each step computes what the next needs, so that long arrays are not carried further than that.
    split = docs.select(
        *own,
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, r"[ \t-\r]+")).alias(name("_words")),
        F.filter(F.split(whole, "\n"), lambda line: F.btrim(line, F.lit(WHITE_SPACE)) != "").alias(name("_lines")),
        F.char_length(_without(whole, WHITE_SPACE)).cast("long").alias(name("word_chars")),
        counted(SYMBOLS).alias(name("n_symbols")), counted(CAPITALS).alias(name("n_capitals")))
    words, lines, windows, repeats = col("_words"), col("_lines"), col("_windows"), col("_repeats")
    scalars = [name("word_chars"), name("n_symbols"), name("n_capitals")]
    hashed = split.select(
        *own, *scalars, F.size(words).cast("long").alias(name("n_words")), F.size(lines).cast("long").alias(name("n_lines")),
        (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias(name("n_dup_lines")),
        F.sort_array(F.transform(
            F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0))),
            lambda word, i: F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")))).alias(name("_windows")))
    scalars += [name("n_words"), name("n_lines"), name("n_dup_lines")]
    equal = F.filter(windows, lambda window, i: (window["h"] == F.get(windows, i + 1)["h"]) | (window["h"] == F.get(windows, i - 1)["h"]))
    found = hashed.select(*own, *scalars, F.sort_array(equal["i"]).alias(name("_repeats")))
    covered = F.aggregate(
        F.transform(repeats, lambda start, i: F.least(F.lit(3), F.coalesce(F.get(repeats, i + 1) - start, F.lit(3)))),
        F.lit(0).cast("long"), lambda total, length: total + length)
    return found.select(*own, *scalars, covered.alias(name("n_repeat_words")))


MEASUREMENTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals")


def fail_bits(prefix: str = "") -> Column:
    """One bit per failed rule, from the measurement columns."""
    bits = F.lit(0).cast("long")
    for bit, rule in enumerate(RULES):
        fails = re.sub("|".join(MEASUREMENTS), lambda name: f"`{prefix}{name[0]}`", rule.fails)
        bits = bits.bitwiseOR(F.when(F.expr(fails), F.lit(1 << bit)).otherwise(F.lit(0)).cast("long"))
    return bits


def rule_ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, the measurements and ``fail_bits``. Other columns are ignored."""
    rows = measured(docs.select(F.col(key).alias("doc_id"), F.col(text).alias("text")))
    return rows.select("doc_id", *MEASUREMENTS, fail_bits().alias("fail_bits"))


def passes(policy: Policy) -> Column:
    """Whether a ledger row passes a policy."""
    return F.col("fail_bits").bitwiseAND(F.lit(policy.mask)) == 0


def ablations(ledger: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Per rule of the policy: documents that fail it, and those that only it rejects.

    The ledger is first counted by its bits, so all that follows works on at most one row for each
    combination of failures.
    """
    counts = ledger.groupBy(F.col("fail_bits").bitwiseAND(F.lit(policy.mask)).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(rule.name).alias("rule"), F.lit(1 << bit).cast("long").alias("bit"))
                      for bit, rule in enumerate(RULES) if rule.name in policy.rules])
    each = counts.select("bits", "n", F.explode(rules).alias("r"))
    return (each.groupBy(F.col("r.rule").alias("rule"))
            .agg(F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("n")).otherwise(0)).alias("n_failed"),
                 F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("n")).otherwise(0)).alias("n_rejected_only_by"))
            .withColumn("policy", F.lit(policy.version)))


def keep_good(docs: DataFrame, policy: Policy = DEFAULT_POLICY, text: str = "text") -> DataFrame:
    """The rows of ``docs`` that pass the policy, unchanged."""
    prefix = "_quality_" + "_" * max(map(len, docs.columns))
    # A filter on the measurements would be pushed below them and compute them anew for each array
    # element. Spark leaves it in place above a non-deterministic column, hence the term that is always 0.
    judged = measured(docs, text, prefix).withColumn(f"{prefix}bits", fail_bits(prefix) + F.floor(F.rand(0)))
    return judged.filter(F.col(f"{prefix}bits").bitwiseAND(F.lit(policy.mask)) == 0).select(*docs.columns)

"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger stores the measurements and one
bit per failed rule; a policy is a set of rules, so changing the policy, or asking what
a rule costs, reads the bits and never the texts again.

Defined cases: a null or empty text has no words and zero measurements, so it fails the
length rule alone; repeated rows give repeated ledger rows; other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.text import WORD, let, windows, words

MEASURES = ("n_words", "word_chars", "n_symbols", "n_marks", "n_lines", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Rule:
    """A named condition over the measurements that marks a document as failing."""

    name: str
    fails: str


#: A rule's position is its bit.  Append new rules; never reorder stored ones.
RULES = (
    Rule("few_words", "n_words < 50"),
    Rule("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("shouting", "10 * n_marks > n_words"),
    Rule("repeated_lines", "2 * n_dup_lines > n_lines"),
    Rule("short_words", "word_chars < 2 * n_words"),
    Rule("long_words", "word_chars > 15 * n_words"),
)

#: Policy versions: the rules that a kept document must pass.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": tuple(rule.name for rule in RULES),
}


def mask(names: tuple[str, ...]) -> int:
    """The bits of the named rules."""
    bits = {rule.name: 1 << i for i, rule in enumerate(RULES)}
    return sum(bits[name] for name in names)


def _covered(hashes: Column) -> Column:
    """Words inside three-word windows that occur at least twice."""
    ordered = F.array_sort(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeats(s: Column) -> Column:
        same = lambda x, i: F.coalesce(F.get(s, i)["h"] == x["h"], F.lit(False))
        marked = F.transform(s, lambda x, i: F.when(same(x, i - 1) | same(x, i + 1), x["i"]))
        return F.sort_array(F.filter(marked, lambda p: p.isNotNull()))

    def spans(starts: Column) -> Column:
        steps = F.transform(starts, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(starts, k + 1) - p, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, n: total + n)

    return let(let(ordered, repeats), spans)


def repeated_words(items: Column) -> Column:
    """How many words lie in a three-word window found twice or more in the text."""
    count = lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(_covered(h))
    return let(windows(items, 3), count)


def measure(text: Column) -> Column:
    """All measurements of a text as one struct of longs."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def fields(w: Column, kept: Column) -> Column:
        values = {
            "n_words": F.size(w),
            "word_chars": F.char_length(F.array_join(w, "")),
            "n_symbols": F.regexp_count(text, F.lit(r"[#*$%&|<>]")),
            "n_marks": F.regexp_count(text, F.lit(r"[!?]{2,}")),
            "n_lines": F.size(kept),
            "n_dup_lines": F.size(kept) - F.size(F.array_distinct(kept)),
            "n_repeat_words": repeated_words(w),
        }
        return F.struct(*[values[name].cast("long").alias(name) for name in MEASURES])

    return let(words(text), lambda w: let(lines, lambda kept: fields(w, kept)))


def ledger(docs: DataFrame) -> DataFrame:
    """``doc_id``, the measurements, and ``failures``: one bit per failed rule."""
    measured = docs.select("doc_id", measure(F.col("text")).alias("m")).select("doc_id", F.inline(F.array("m")))
    bits = [F.when(F.expr(rule.fails), F.lit(1 << i)).otherwise(F.lit(0)) for i, rule in enumerate(RULES)]
    failures = bits[0]
    for bit in bits[1:]:
        failures = failures.bitwiseOR(bit)
    return measured.withColumn("failures", failures.cast("long"))


def passes(failures: Column, policy: str) -> Column:
    """Whether a document with these failure bits is kept under a policy version."""
    return failures.bitwiseAND(F.lit(mask(POLICIES[policy]))) == 0


def ablation(rows: DataFrame, policy: str) -> DataFrame:
    """Per rule of a policy: documents failing it, and those that only it rejects."""
    active = mask(POLICIES[policy])
    combined = rows.groupBy(F.col("failures").bitwiseAND(F.lit(active)).alias("bits")).count()
    rules = F.explode(F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(mask((name,))).alias("bit")) for name in POLICIES[policy]]))
    return (
        combined.select("bits", "count", rules.alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(F.col("bits").bitwiseAND(F.col("r.bit")) != 0, F.col("count")).otherwise(0)).alias("failing"),
            F.sum(F.when(F.col("bits") == F.col("r.bit"), F.col("count")).otherwise(0)).alias("rejected_by_it_alone"),
        )
    )

"""Quality rules: fixed checks, then a decision list learnt from labels.

The list consists of conjunctions of thresholds on text statistics, each of
which marks a text as poor. Sequential covering finds them one by one: a rule
grows by the condition that gains most information about labelled poor texts,
is pruned on labelled texts held back for that, and takes the texts it covers
out of the search for the next. Every count comes from one small aggregation;
the finished list is a chain of ``CASE WHEN`` conditions.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from biocatalog.llm.storage import stored

BLANKS = " \t\n\x0b\f\r"
BLANK = r"[\x20\x09-\x0D]+"
# Words of a passage that counts as repeated.
WINDOW = 8
# Statistics that rules may test, as shares or means that do not grow with length.
TESTED = ["word_length", "symbol_share", "sign_share", "capital_share", "distinct_share", "repeat_share", "dup_line_share"]
# Steps into which each statistic's range in labelled texts is cut.
STEPS = 64
# A rule needs this share of poor texts among those it covers.
PRECISION = 0.9
# And this many labelled poor texts.
LEAST_COVERED = 3
MOST_CONDITIONS = 4


def _repeated_words(found: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words within passages of ``WINDOW`` words that
    occur twice or more in the same text, first occurrences included."""
    hashes = F.transform("words", lambda w: F.xxhash64(w))
    found = found.withColumn("_hashes", hashes)
    passages = F.transform(F.sequence(F.lit(0), F.size("words") - WINDOW), lambda i: F.xxhash64(*[F.get("_hashes", i + k) for k in range(WINDOW)]))
    found = found.withColumn("_passages", F.when(F.size("words") >= WINDOW, passages).otherwise(F.array().cast("array<bigint>")))
    repeats = F.size(F.array_distinct("_passages")) < F.size("_passages")
    # Only texts with a repeated passage are sorted to find where they start.
    ordered = F.when(repeats, F.sort_array(F.transform("_passages", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
    found = found.withColumn("_ordered", ordered)
    twice = F.filter(
        "_ordered", lambda x, k: (F.get("_ordered", k - 1)["h"] == x["h"]) & (k > 0) | F.coalesce(F.get("_ordered", k + 1)["h"] == x["h"], F.lit(False))
    )
    found = found.withColumn("_starts", F.sort_array(F.transform(twice, lambda x: x["i"])))
    start = F.struct(F.lit(0).alias("end"), F.lit(0).cast("bigint").alias("n"))

    def cover(state: Column, at: Column) -> Column:
        return F.struct((at + WINDOW).alias("end"), (state["n"] + at + WINDOW - F.greatest(state["end"], at)).alias("n"))

    covered = F.aggregate("_starts", start, cover, lambda state: state["n"])
    return found.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("bigint"))).drop("_hashes", "_passages", "_ordered", "_starts")


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id``, the counts ``n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words`` and the statistics ``TESTED`` of every whole text. A null
    text has no words; a share of nothing is 0."""
    text = F.coalesce("text", F.lit(""))
    found = docs.select("doc_id", text.alias("text"), F.btrim(text, F.lit(BLANKS)).alias("trimmed"))
    words = F.when(F.col("trimmed") == "", F.array().cast("array<string>")).otherwise(F.split("trimmed", BLANK))
    found = found.select("doc_id", "text", words.alias("words"))
    joined = F.array_join("words", "")
    lines = F.filter(F.split("text", "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")
    found = found.select(
        "doc_id", "words", joined.alias("joined"), lines.alias("lines"),
    )
    found = found.select(
        "doc_id",
        "words",
        F.size("words").cast("bigint").alias("n_words"),
        F.length("joined").cast("bigint").alias("word_chars"),
        F.length(F.regexp_replace("joined", r"[^#*$%&|<>]+", "")).cast("bigint").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.size("lines").alias("_lines"),
        F.length(F.regexp_replace("joined", r"[\p{L}\p{N}]+", "")).alias("_signs"),
        F.length(F.regexp_replace("joined", r"[^\p{Lu}]+", "")).alias("_capitals"),
        F.size(F.array_distinct("words")).alias("_distinct"),
    )
    found = _repeated_words(found)

    def share(part: str, whole: str) -> Column:
        return F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))

    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        share("word_chars", "n_words").alias("word_length"),
        share("n_symbols", "word_chars").alias("symbol_share"),
        share("_signs", "word_chars").alias("sign_share"),
        share("_capitals", "word_chars").alias("capital_share"),
        share("_distinct", "n_words").alias("distinct_share"),
        share("n_repeat_words", "n_words").alias("repeat_share"),
        share("n_dup_lines", "_lines").alias("dup_line_share"),
    )


def base_failed() -> Column:
    """The fixed checks: under 20 words, or over 30 % of them repeated."""
    return (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    """A threshold on one statistic."""

    statistic: str
    at_least: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.statistic)
        return value >= self.threshold if self.at_least else value < self.threshold

    def __str__(self) -> str:
        return f"{self.statistic} {'>=' if self.at_least else '<'} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def holds(rule: Rule) -> Column:
    """True where all conditions of a rule hold."""
    found = F.lit(True)
    for condition in rule:
        found = found & condition.column()
    return found


def _gain(before: tuple[int, int], after: tuple[int, int]) -> float:
    """Information gained about poor texts when the covered ones go from
    ``before`` to ``after`` (poor, good)."""
    if not after[0]:
        return 0.0
    return after[0] * (math.log2(after[0] / sum(after)) - math.log2(before[0] / sum(before)))


def _grow(rows: DataFrame, edges: dict[str, list[float]]) -> Rule:
    """Add the best condition until the rule covers poor texts only."""
    rule: Rule = ()
    while len(rule) < MOST_CONDITIONS:
        # Poor and good texts in each step of each statistic, in one pass.
        table = rows.filter(holds(rule)).select("poor", _steps(edges).alias("x")).groupBy("x.s", "x.k")
        cells = table.agg(F.count_if("poor").alias("poor"), F.count_if(~F.col("poor")).alias("good")).collect()
        best, gain, covered = None, 0.0, (0, 0)
        for name, cuts in edges.items():
            own = {c.k: (c.poor, c.good) for c in cells if c.s == name}
            total = tuple(sum(c[i] for c in own.values()) for i in (0, 1))
            below = (0, 0)
            for k, cut in enumerate(cuts):
                below = tuple(below[i] + own.get(k, (0, 0))[i] for i in (0, 1))
                above = (total[0] - below[0], total[1] - below[1])
                for at_least, after in ((True, above), (False, below)):
                    if total[0] and (now := _gain(total, after)) > gain + 1e-9:
                        best, gain, covered = Condition(name, at_least, cut), now, after
        if best is None:
            break
        rule += (best,)
        if not covered[1]:
            break
    return rule


def _steps(edges: dict[str, list[float]]) -> Column:
    """For each statistic its name and the number of thresholds it reaches."""
    return F.explode(
        F.array(*[F.struct(F.lit(name).alias("s"), F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: F.col(name) >= cut)).alias("k")) for name, cuts in edges.items()])
    )


def _prune(rows: DataFrame, rule: Rule) -> tuple[Rule, int, int]:
    """The beginning of a rule that tells poor texts best from good ones among
    ``rows``, and how many of each it covers."""
    sums = []
    for size in range(1, len(rule) + 1):
        inside = holds(rule[:size])
        sums += [F.count_if(inside & F.col("poor")), F.count_if(inside & ~F.col("poor"))]
    counts = rows.agg(*[s.alias(f"c{i}") for i, s in enumerate(sums)]).first()
    tried = [(size, counts[2 * size - 2], counts[2 * size - 1]) for size in range(1, len(rule) + 1)]
    size, poor, good = max(tried, key=lambda t: ((t[1] - t[2]) / max(1, t[1] + t[2]), t[1], -t[0]))
    return rule[:size], poor, good


def learn_rules(labelled: DataFrame) -> list[Rule]:
    """Ordered rules for poor texts from rows with the statistics ``TESTED``, a
    ``doc_id`` and ``poor`` (boolean). Two thirds of the rows grow rules, the
    others prune them. Without poor or good texts there are no rules."""
    rows = stored(labelled.select("doc_id", "poor", *TESTED).filter(F.col("poor").isNotNull()), "rules-labelled")
    cuts = rows.agg(*[F.percentile_approx(s, [k / STEPS for k in range(1, STEPS)], 1000).alias(s) for s in TESTED], *[F.percentile_approx(F.when(F.col("poor"), F.col(s)), [k / STEPS for k in range(1, STEPS)], 1000).alias(f"poor_{s}") for s in TESTED]).first()
    edges = {s: sorted({*(cuts[s] or []), *(cuts[f"poor_{s}"] or [])}) for s in TESTED}
    growing = F.pmod(F.xxhash64("doc_id"), F.lit(3)) > 0
    rules: list[Rule] = []
    left = F.lit(True)
    while True:
        rule = _grow(rows.filter(growing & left), edges)
        if not rule:
            return rules
        rule, poor, good = _prune(rows.filter(~growing & left), rule)
        if poor < LEAST_COVERED or poor < PRECISION * (poor + good):
            return rules
        rules.append(rule)
        left = left & ~holds(rule)


def verdict(rules: list[Rule]) -> Column:
    """False where a rule marks a text as poor, by the first that holds; else true."""
    found = F.lit(True)
    for rule in reversed(rules):
        found = F.when(holds(rule), F.lit(False)).otherwise(found)
    return found


def judge(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Per document the counts of :func:`text_statistics`, ``base_failed`` and
    ``kept``: false if a fixed check fails, else the decision list's verdict.

    ``labels`` has ``doc_id`` and ``quality`` (0 poor, 1 good, others ignored);
    the list is learnt from the labelled texts that pass the fixed checks."""
    found = stored(text_statistics(docs), "rules-statistics")
    known = labels.filter(F.col("quality").isin(0, 1)).select("doc_id", (F.col("quality") == 0).alias("poor"))
    rules = learn_rules(found.filter(~base_failed()).join(known, "doc_id"))
    counts = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select(*counts, base_failed().alias("base_failed"), (~base_failed() & verdict(rules)).alias("kept"))

"""Text quality by weak supervision: rules vote or abstain, and their accuracies are estimated.

No rule is trusted alone. Each one votes "good" or "bad" on the documents it has an opinion about
and abstains on the rest. Expectation-maximisation finds how often each rule is right, from how the
rules agree with each other, without labels. A document's votes, weighted by those accuracies,
give the probability that it is good.

Votes reach the estimation only as counts per vote pattern. There are at most 3 ** rules of them,
whatever the corpus, so the estimation itself runs on the driver in plain arithmetic; measuring,
voting, counting and scoring are Spark SQL expressions.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martforge.llm.storage import stored

BLANKS = " \t\n\x0b\x0c\r"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals")


@dataclass(frozen=True)
class Rule:
    """A verdict on the documents that meet an SQL condition over the measures, and none on others."""

    name: str
    good: bool
    condition: str


RULES = (
    Rule("prose", True, "word_chars between 3 * n_words and 9 * n_words and n_symbols <= 0.02 * n_words and n_capitals <= 0.15 * word_chars"),
    Rule("varied", True, "n_lines > 3 and n_repeat_words <= 0.05 * n_words and n_symbols <= 0.2 * n_words"),
    Rule("word_length", False, "word_chars < 2 * n_words or word_chars > 12 * n_words"),
    Rule("symbols", False, "n_symbols > 0.1 * n_words"),
    Rule("repeated_lines", False, "n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_words", False, "n_repeat_words > 0.25 * n_words"),
    Rule("capitals", False, "n_capitals > 0.4 * word_chars"),
)
# Documents that no rule needs to judge: hardly any text, or mostly repetition.
BASE_FAILED = "n_words < 50 or 100 * n_repeat_words > 50 * n_words"


def measured(docs: DataFrame, keep: Sequence[str] | None = None) -> DataFrame:
    """``row`` (the ``keep`` columns of ``docs``, all by default) and the measures of ``text``.

    n_words, word_chars (characters in words), n_symbols (of ``#*$%&|<>``), n_lines (with a word),
    n_dup_lines (equal to an earlier line), n_repeat_words (words in runs of three that occur
    again in the text) and n_capitals. A null or blank text has zeros.
    """
    text = F.coalesce("text", F.lit(""))
    trimmed = F.btrim(text, F.lit(BLANKS))
    split = docs.select(
        F.struct(*[docs[c] for c in keep or docs.columns]).alias("row"),
        text.alias("text"),
        F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\x09-\\x0D]+")).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "").alias("lines"),
    )
    return split.select(
        "row",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        _let(F.col("words"), _repeated_words).alias("n_repeat_words"),
        F.size("lines").cast("long").alias("n_lines"),
        F.regexp_count("text", F.lit("\\p{Lu}")).cast("long").alias("n_capitals"),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """How many of ``words`` stand in runs of three that occur again."""
    runs = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.struct(F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)).alias("run"), i.alias("at")),
    )

    def places(runs: Column) -> Column:
        """Where runs start that equal a neighbour in sorted order."""
        equal = F.filter(runs, lambda x, i: (x["run"] == F.get(runs, i - 1)["run"]) | (x["run"] == F.get(runs, i + 1)["run"]))
        return F.sort_array(F.transform(equal, lambda x: x["at"]))

    def covered(places: Column) -> Column:
        """A run covers three words, or fewer if the next one starts within it."""
        each = F.transform(places, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - at, F.lit(3))))
        return F.aggregate(each, F.lit(0).cast("long"), lambda total, n: total + n)

    return _let(_let(F.sort_array(runs), places), covered)


def vote(rule: Rule) -> Column:
    """1 for good, -1 for bad, 0 for no vote."""
    return F.when(F.expr(rule.condition), 1 if rule.good else -1).otherwise(0)


def log_odds(votes: Sequence[int], accuracies: Sequence[float]) -> float:
    """Log-odds that a document with these votes is good, with good and bad equally likely before."""
    return sum(v * math.log(a / (1 - a)) for v, a in zip(votes, accuracies))


def estimate(patterns: Mapping[tuple[int, ...], int], rules: int, rounds: int = 200) -> list[float]:
    """How often each rule is right when it votes, from the number of documents per vote pattern.

    Starts from rules that are right four times in five, and counts ten imagined votes of that
    accuracy for each rule, so a rule that hardly ever votes keeps it.
    """
    start, weight = 0.8, 10.0
    now = [start] * rules
    for _ in range(rounds):
        right, voted = [weight * start] * rules, [weight] * rules
        for votes, n in patterns.items():
            good = n / (1 + math.exp(-log_odds(votes, now)))
            for j, v in enumerate(votes):
                if v:
                    voted[j] += n
                    right[j] += good if v > 0 else n - good
        last, now = now, [r / n for r, n in zip(right, voted)]
        if max(abs(a - b) for a, b in zip(now, last)) < 1e-9:
            break
    return now


def judge(docs: DataFrame, keep: Sequence[str] | None = None, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``row``, the measures, ``quality`` (probability that the text is good), ``base_failed`` and ``kept``.

    Kept are documents that don't fail the base limits and are at least as likely good as bad. Every
    input row is returned, repeats and null texts included; an empty table stays empty.
    """
    votes = stored(measured(docs, keep), "measures").withColumn("votes", F.array(*[vote(r) for r in rules]))
    patterns = {tuple(r["votes"]): r["count"] for r in votes.groupBy("votes").count().collect()}
    odds = F.lit(0.0)
    for j, accuracy in enumerate(estimate(patterns, len(rules))):
        odds += F.col("votes")[j] * math.log(accuracy / (1 - accuracy))
    return (
        votes.withColumn("quality", 1 / (1 + F.exp(-odds)))
        .withColumn("base_failed", F.expr(BASE_FAILED))
        .withColumn("kept", ~F.col("base_failed") & (F.col("quality") >= 0.5))
    )


def keep_good(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that are kept, with their columns."""
    return judge(docs).where("kept").select("row.*")

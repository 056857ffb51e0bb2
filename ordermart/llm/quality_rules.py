"""Quality of documents by weak supervision: rules vote, and what they are worth follows from how they agree.

Every rule looks at one measure of a document and votes for a good text, for a
bad one, or abstains.  No document is labelled.  Expectation-maximisation finds
how often each rule's votes are right on good and on bad documents, and a
document's quality is the posterior probability of being good given all its
votes; a rule that abstains says nothing.  A rule that often fails clean texts
so loses its weight, where a filter that asks all rules to pass would drop them.

Texts are measured once with built-in functions.  Estimation then works on the
counts of the vote patterns, of which there are at most three to the power of
the number of rules, however many documents there are.
"""

import math
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermart.session import shared_dir

GAP = r"[\x20\x09-\x0D]+"
IN_WORD = r"[^\x20\x09-\x0D]"
WINDOW = 3
FEW_WINDOWS = 32
MEASURES = [
    "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_letters", "n_capitals", "n_ends",
    "n_marks",
]
GOOD, BAD, ABSTAIN = 1, -1, 0
MAX_STEPS, ENOUGH = 60, 1e-3


class Rule(NamedTuple):
    """A measure, given as a ratio of two others, with the range that good texts have and the one they hardly ever have.

    Both ranges include their ends; the rule abstains between them.
    """

    part: str
    whole: str
    good: tuple[float, float]
    usual: tuple[float, float]

    def vote(self) -> Column:
        share = F.col(self.part) / F.nullif(F.col(self.whole), F.lit(0))
        return (
            F.when(share.between(*self.good), GOOD).when(share.isNotNull() & ~share.between(*self.usual), BAD).otherwise(ABSTAIN)
        )


RULES = {
    "word_length": Rule("word_chars", "n_words", (3.5, 8.5), (2.5, 12)),
    "symbols": Rule("n_symbols", "n_words", (0, 0.02), (0, 0.1)),
    "repeated_lines": Rule("n_dup_lines", "n_lines", (0, 0.1), (0, 0.3)),
    "repeated_phrases": Rule("n_repeat_words", "n_words", (0, 0.15), (0, 0.4)),
    "letters": Rule("n_letters", "word_chars", (0.9, 1), (0.75, 1)),
    "lone_marks": Rule("n_marks", "n_words", (0, 0.02), (0, 0.1)),
    "capitals": Rule("n_capitals", "n_letters", (0, 0.1), (0, 0.3)),
    "sentences": Rule("n_ends", "n_words", (0.02, 0.25), (0.005, 0.4)),
}


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, every column in ``MEASURES``) of every document.

    Words are separated by ASCII white space.  A null text has no words and no
    lines.  ``n_repeat_words`` counts the words that lie in a window of three
    words which the text holds at least twice; windows are compared by 64-bit
    hashes.  ``n_dup_lines`` counts lines with a word that equal an earlier line.
    """
    whole = docs.select(F.col(key).alias("_key"), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    parts = whole.select(
        "_key", F.array_remove(F.split("_text", GAP), "").alias("_words"),
        F.filter(F.split("_text", "\n"), lambda line: line.rlike(IN_WORD)).alias("_lines"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
        F.length(F.regexp_replace("_text", r"[^\p{L}]+", "")).alias("n_letters"),
        F.length(F.regexp_replace("_text", r"[^\p{Lu}]+", "")).alias("n_capitals"),
        F.regexp_count("_text", F.lit(rf"[.!?…。](?!{IN_WORD})")).alias("n_ends"),
        F.regexp_count("_text", F.lit(rf"(?<!{IN_WORD})[^\p{{L}}\p{{N}}\x20\x09-\x0D]+(?!{IN_WORD})")).alias("n_marks"),
    )
    counts = ["n_symbols", "n_letters", "n_capitals", "n_ends", "n_marks"]
    windows = parts.select(
        "_key", *counts, F.size("_words").alias("n_words"), F.length(F.array_join("_words", "")).alias("word_chars"),
        F.size("_lines").alias("n_lines"), (F.size("_lines") - F.size(F.array_distinct("_lines"))).alias("n_dup_lines"),
        F.transform(
            F.slice("_words", 1, F.greatest(F.size("_words") - (WINDOW - 1), F.lit(0))),
            lambda word, i: F.xxhash64(word, *[F.get("_words", i + ahead) for ahead in range(1, WINDOW)]),
        ).alias("_windows"),
    )
    counts += ["n_words", "word_chars", "n_lines", "n_dup_lines"]
    ordered = windows.withColumn("_sorted", F.sort_array("_windows"))
    again = ordered.select("_key", *counts, "_windows", F.array_distinct(
        F.filter("_sorted", lambda window, i: window == F.get("_sorted", i + 1))).alias("_again"))
    # Most texts repeat few windows, which are looked up one by one.  In others sorting brings equal windows together.
    looked_up = F.array_compact(F.transform("_windows", lambda window, i: F.when(F.array_contains("_again", window), i)))
    repeated = again.withColumn("_placed", F.when(F.size("_again") > FEW_WINDOWS, F.sort_array(F.transform(
        "_windows", lambda window, i: F.struct(window.alias("window"), i.alias("at")))))).select(
        "_key", *counts, F.when(F.size("_again") <= FEW_WINDOWS, looked_up).otherwise(F.sort_array(F.transform(
            F.filter("_placed", lambda w, i: (w["window"] == F.get("_placed", i + 1)["window"]).eqNullSafe(True)
                     | (w["window"] == F.get("_placed", i - 1)["window"]).eqNullSafe(True)),
            lambda w: w["at"]))).alias("_starts"))
    # A repeated window adds the words up to the next one's start.
    covered = F.aggregate(
        F.transform("_starts", lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get("_starts", i + 1) - at, F.lit(WINDOW)))),
        F.lit(0), lambda total, words: total + words)
    measured = repeated.select("_key", *counts, covered.alias("n_repeat_words"))
    return measured.select(F.col("_key").alias(key), *[F.col(name).cast("long").alias(name) for name in MEASURES])


class Estimate(NamedTuple):
    """The share of good documents, and of each rule's votes the share that calls good and bad documents good."""

    prior: float
    on_good: Mapping[str, float]
    on_bad: Mapping[str, float]

    def posterior(self) -> Column:
        """The probability that a document with the rules' votes, one column each, is good."""
        odds = F.lit(math.log(self.prior / (1 - self.prior)))
        for name, right in self.on_good.items():
            wrong = self.on_bad[name]
            odds = odds + F.when(F.col(name) == GOOD, math.log(right / wrong)).when(
                F.col(name) == BAD, math.log((1 - right) / (1 - wrong))).otherwise(0.0)
        return 1 / (1 + F.exp(-odds))


def estimate(votes: DataFrame, rules: list[str]) -> Estimate | None:
    """What each rule's votes are worth, from votes alone; None without any row.

    ``votes`` has one column per rule.  At the start, documents without a vote
    for a bad text are taken to be good; each step then weighs the rules by the
    documents and the documents by the rules, until no share moves by more than
    ``ENOUGH`` or ``MAX_STEPS`` is reached.
    """
    patterns = votes.groupBy(*rules).agg(F.count(F.lit(1)).alias("_n")).coalesce(1).checkpoint()
    found, good = None, F.when(F.least(*rules) == BAD, 0.1).otherwise(0.9)
    for _ in range(MAX_STEPS):
        weighed = patterns.select("*", (F.col("_n") * good).alias("_good"))
        sums = weighed.agg(F.sum("_n").alias("all"), F.sum("_good").alias("good"), *[
            F.sum(F.when(F.col(name) == vote, F.col(count)).otherwise(0)).alias(f"{name} {vote} {count}")
            for name in rules for vote in (GOOD, BAD) for count in ("_n", "_good")
        ]).first()
        if not sums["all"]:
            return None
        on_good, on_bad = {}, {}
        for name in rules:
            (says_good, of_good), (says_bad, of_bad) = [[sums[f"{name} {v} {c}"] for c in ("_n", "_good")] for v in (GOOD, BAD)]
            # One imagined vote of each kind keeps the shares away from 0 and 1.
            on_good[name] = (of_good + 1) / (of_good + of_bad + 2)
            on_bad[name] = (says_good - of_good + 1) / (says_good - of_good + says_bad - of_bad + 2)
        before, found = found, Estimate((sums["good"] + 1) / (sums["all"] + 2), on_good, on_bad)
        if before and max(abs(new[name] - old[name]) for new, old in zip(found[1:], before[1:], strict=True) for name in rules) < ENOUGH:
            break
        good = found.posterior()
    return found


def judge_quality(docs: DataFrame, key: str = "doc_id", text: str = "text", rules: Mapping[str, Rule] = RULES) -> DataFrame:
    """(key, every column in ``MEASURES``, one vote per rule, quality) of every document.

    ``quality`` is the probability, from 0 to 1, that the document is good.
    Null and empty texts get no votes but those their measures allow, repeated
    rows and keys are judged alike, and an empty table gives no rows.  Other
    columns are ignored.
    """
    shared_dir(docs.sparkSession)
    measured = measure(docs, key, text).checkpoint()
    votes = measured.withColumns({name: rule.vote() for name, rule in rules.items()})
    learned = estimate(votes, list(rules))
    return votes.withColumn("quality", learned.posterior() if learned else F.lit(None).cast("double"))

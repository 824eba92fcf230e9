"""Rule-based quality filter with cutoffs whose false-rejection risk is bounded.

Fixed base rules reject texts that are very short or mostly repetition. Further
rules compare a measure of the text (symbols per word, share of capitals, ...)
with a cutoff. Cutoffs are not set by hand: per stratum (a language) labelled
documents serve as a holdout, and a cutoff may be used only if an exact binomial
test shows that it rejects at most a stated share of good documents. The tests
of all strata, rules and cutoffs are corrected for their number.
"""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from legwise.llm.texts import column, fresh_name, stored

MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20
REPEAT_WINDOW = 5

SYMBOLS = "#*$%&|<>"
WHITE_SPACE = " \t\n\x0b\x0c\r"
NOT_CAPITALS = bytes(b for b in range(256) if not 65 <= b <= 90)

STATS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_exclamations"]
STATS_TYPE = pa.struct([(name, pa.int64()) for name in STATS])

# Cutoffs from the most lenient to the strictest; a text fails a rule when its
# measure is above the cutoff.
CUTOFFS = {
    "symbols_per_word": [2.0, 1.0, 0.7, 0.5, 0.35, 0.25, 0.15],
    "capitals_share": [0.95, 0.8, 0.6, 0.45, 0.3, 0.2],
    "exclamations_per_word": [2.0, 1.0, 0.7, 0.5, 0.35, 0.25, 0.15],
    "duplicate_lines_per_word": [0.5, 0.2, 0.1, 0.05, 0.02],
}
MAX_FALSE_REJECTION = 0.02
CONFIDENCE = 0.95


def text_stats(text: str | None) -> dict[str, int]:
    """Counts over one whole text; all 0 for a null text.

    ``n_repeat_words`` counts the words that lie in a five-word window found
    twice or more in the text, ``n_dup_lines`` the lines with a word that equal
    an earlier line.
    """
    if not text:
        return dict.fromkeys(STATS, 0)
    raw = text.encode("utf-8", "surrogatepass")
    words = raw.split()
    seen: set[str] = set()
    duplicate_lines = 0
    for line in text.split("\n"):
        if line.strip(WHITE_SPACE):
            duplicate_lines += line in seen
            seen.add(line)
    return {
        "n_words": len(words),
        "word_chars": len(text) - sum(text.count(c) for c in WHITE_SPACE),
        "n_symbols": sum(text.count(c) for c in SYMBOLS),
        "n_dup_lines": duplicate_lines,
        "n_repeat_words": repeated_words(words),
        "n_capitals": len(raw.translate(None, NOT_CAPITALS)),
        "n_exclamations": text.count("!"),
    }


def repeated_words(words: list[bytes], window: int = REPEAT_WINDOW) -> int:
    windows = list(zip(*(words[i:] for i in range(window))))
    if len(set(windows)) == len(windows):
        return 0
    found = Counter(windows)
    count = covered_to = 0
    for start, w in enumerate(windows):
        if found[w] > 1:
            count += start + window - max(start, covered_to)
            covered_to = start + window
    return count


@F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in STATS]))
def _stats(texts: pa.Array) -> pa.Array:
    return pa.array((text_stats(t.as_py()) for t in texts), STATS_TYPE)


def base_failed(stats: Column) -> Column:
    return (stats["n_words"] < MIN_WORDS) | (100 * stats["n_repeat_words"] > MAX_REPEATED_PERCENT * stats["n_words"])


def _measures(stats: Column) -> dict[str, Column]:
    words, chars = (F.greatest(stats[c], F.lit(1)) for c in ("n_words", "word_chars"))
    return {
        "symbols_per_word": stats["n_symbols"] / words,
        "capitals_share": stats["n_capitals"] / chars,
        "exclamations_per_word": stats["n_exclamations"] / words,
        "duplicate_lines_per_word": stats["n_dup_lines"] / words,
    }


def most_false_rejections(n: int, risk: float, error: float) -> int:
    """The most rejected of ``n`` good documents that still prove a rejection rate of at most ``risk``.

    It is the largest k with P(Binomial(n, risk) <= k) <= error, the same as an
    exact (Clopper-Pearson) upper bound of at most ``risk``; -1 if even 0 proves nothing.
    """
    total, log_term, k = 0.0, n * math.log1p(-risk), 0
    while k <= n:
        total += math.exp(log_term)
        if total > error:
            break
        log_term += math.log((n - k) / (k + 1)) + math.log(risk / (1 - risk)) if k < n else 0.0
        k += 1
    return k - 1


def choose_cutoff(good: np.ndarray, bad: np.ndarray, risk: float, error: float) -> int | None:
    """Index of the cutoff to use, or None.

    ``good[i]`` and ``bad[i]`` count labelled documents whose measure is above i
    of the cutoffs, which are the i strictest. Among the cutoffs that pass the
    test, the one with the best balance of caught bad and lost good documents is
    taken, the more lenient on a tie; one that catches nothing is not used.
    """
    n_good, n_bad = good.sum(), bad.sum()
    if not n_good or not n_bad:
        return None
    allowed = most_false_rejections(int(n_good), risk, error)
    best, chosen = 0.0, None
    for place in range(len(good) - 1):
        above = len(good) - 1 - place
        lost, caught = good[above:].sum(), bad[above:].sum()
        gain = caught / n_bad - lost / n_good
        if lost <= allowed and gain > best:
            best, chosen = gain, place
    return chosen


def _learn(n_strata: int, max_false_rejection: float, confidence: float):
    tests = n_strata * sum(map(len, CUTOFFS.values()))

    def learn(counts: pd.DataFrame) -> pd.DataFrame:
        row = {"stratum": counts["stratum"].iloc[0]}
        for rule, cutoffs in CUTOFFS.items():
            above = {q: np.zeros(len(cutoffs) + 1, dtype=np.int64) for q in (0, 1)}
            for q, level, n in counts.loc[counts["rule"] == rule, ["quality", "level", "n"]].itertuples(index=False):
                above[q][level] += n
            i = choose_cutoff(above[1], above[0], max_false_rejection / len(CUTOFFS), (1 - confidence) / tests)
            row[rule] = math.inf if i is None else cutoffs[i]
        return pd.DataFrame([row])

    return learn


def learn_cutoffs(labelled: DataFrame, max_false_rejection: float = MAX_FALSE_REJECTION,
                  confidence: float = CONFIDENCE) -> DataFrame:
    """One row per stratum with a cutoff for every rule (infinity: the rule is off).

    ``labelled`` holds stratum, quality (1 good, 0 bad; other rows are ignored)
    and stats of documents that pass the base rules. With the stated confidence,
    the rules together reject at most ``max_false_rejection`` of the good
    documents of every stratum. Only counts by stratum, rule and cutoff leave
    the executors' partial sums.
    """
    s = F.col("stats")
    levels = [F.struct(F.lit(rule).alias("rule"), sum((m > c).cast("int") for c in CUTOFFS[rule]).alias("level"))
              for rule, m in _measures(s).items()]
    counts = (labelled.filter(F.col("quality").isin(0, 1))
              .select("stratum", F.col("quality").cast("int").alias("quality"), F.explode(F.array(*levels)).alias("r"))
              .groupBy("stratum", "quality", "r.rule", "r.level").agg(F.count("*").alias("n")))
    counts = stored(counts, "rule-counts")
    n_strata = counts.select("stratum").distinct().count()
    schema = "stratum string, " + ", ".join(f"{rule} double" for rule in CUTOFFS)
    return counts.groupBy("stratum").applyInPandas(_learn(max(1, n_strata), max_false_rejection, confidence), schema)


def _verdict(df: DataFrame, cutoffs: DataFrame, stats: str, stratum: str, kept: str) -> DataFrame:
    """``df`` with a boolean column ``kept``; strata without cutoffs face the base rules only."""
    c = cutoffs.select(F.struct(*cutoffs.columns).alias(kept))
    joined = df.join(c, column(df, stratum).eqNullSafe(c[kept]["stratum"]), "left")
    s = joined[stats]
    passes = [F.coalesce(m <= joined[kept][rule], F.lit(True)) for rule, m in _measures(s).items()]
    ok = ~base_failed(s)
    for p in passes:
        ok &= p
    return joined.withColumn(kept, ok)


def _text_stats(docs: DataFrame) -> DataFrame:
    return stored(docs.select("doc_id", F.col("lang").cast("string").alias("stratum"), _stats("text").alias("stats")),
                  "text-stats")


def _cutoffs_for(judged: DataFrame, labels: DataFrame) -> DataFrame:
    """Cutoffs learnt from those of the ``judged`` documents that have a label."""
    marks = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    return learn_cutoffs(judged.filter(~base_failed(F.col("stats"))).join(marks, "doc_id"))


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per document: doc_id, the text's counts, base_failed and kept.

    Null and empty texts have no words and fail the base rules. A null language
    is a stratum of its own. Repeated rows are judged alike; other columns of
    either table are ignored. An empty table gives an empty result, and without
    labels only the base rules apply.
    """
    judged = _text_stats(docs)
    cutoffs = _cutoffs_for(judged, labels)
    out = _verdict(judged, cutoffs, "stats", "stratum", "kept")
    return out.select("doc_id", "stats.*", base_failed(F.col("stats")).alias("base_failed"), "kept")


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with their columns unchanged (see judge_documents)."""
    stats = fresh_name(docs, "stats")
    kept = fresh_name(docs, "kept")
    # Counts are matched with the labels, not texts, which are far larger to shuffle.
    cutoffs = _cutoffs_for(_text_stats(docs), labels)
    judged = docs.withColumn(stats, _stats(column(docs, "text")))
    return (_verdict(judged, cutoffs, stats, "lang", kept).filter(F.col(kept))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))

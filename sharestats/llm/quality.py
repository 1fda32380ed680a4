"""Quality rules with risk-controlled thresholds.

Two base rules reject a document outright: too few words, or too large a part
of its words in repeated three-word runs.  Three further rules reject a
document whose share of symbols, repeated lines or repeated runs is above a
cutoff.  The cutoffs are learned for each stratum (by default the language)
from labelled documents: a cutoff is allowed only if an exact binomial test
shows that it rejects less than its rule's part of ``max_loss`` of the good
documents, at an error level divided by the number of strata and rules.  The
cutoffs of a rule are nested: from the loosest to the strictest they lose ever
more, so testing them in this order up to the first failure needs no further
division.  Among the allowed cutoffs of a rule the one that rejects most bad
documents is used; where a rule catches nothing bad, there is none.

Strata with too few good labels for any test to succeed are merged into a
common one, which also serves strata without labels.

A null text has no words and fails the base rules.  A null stratum is a
stratum of its own.  Labels without a document, and null labels, are ignored.
All of it is built from column functions, joins and aggregates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MIN_WORDS = 50
MAX_REPEAT_PCT = 50
MAX_LOSS = 0.01
ERROR = 0.05
RUN = 3
CUTOFFS = [0.01, 0.02, 0.03, 0.05, 0.08, 0.12, 0.16, 0.2, 0.25, 0.3, 0.35, 0.4, 0.45]
SYMBOLS = "#*$%&|<>"
BLANK = r"[\x20\x09-\x0D]+"


def text_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with a struct column ``features``; an existing one is replaced."""
    whole = F.coalesce(F.col(text), F.lit(""))
    split = F.filter(F.split(whole, BLANK), lambda w: w != "")
    lines = F.filter(F.split(whole, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    # A run's hash with its place in the low part: one sort brings equal runs together.
    count = F.greatest(F.size("_words") - (RUN - 1), F.lit(0))
    runs = F.transform(F.slice("_words", F.lit(1), count), lambda w, i: F.shiftrightunsigned(
        F.xxhash64(w, *[F.get("_words", i + k) for k in range(1, RUN)]), 1))
    size = F.size("_runs")
    keyed = F.sort_array(F.transform("_runs", lambda run, i: run - run % size + i))
    # In sorted order a repeated run stands next to its copies.
    doubled = F.filter("_keyed", lambda x, i: (
        ((i > 0) & (F.get("_keyed", i - 1) >= x - x % size))
        | F.coalesce(F.get("_keyed", i + 1) < x - x % size + size, F.lit(False))))
    covered = F.size(F.array_distinct(F.flatten(F.transform(
        doubled, lambda x: F.array(*[x % size + k for k in range(RUN)])))))
    return (docs.withColumn("_words", split).withColumn("_lines", lines).withColumn("_runs", runs)
            .withColumn("_keyed", F.when(F.size(F.array_distinct("_runs")) < size, keyed))
            .withColumn("features", F.struct(
                F.size("_words").cast("long").alias("n_words"),
                F.length(F.translate(whole, " \t\n\x0b\f\r", "")).cast("long").alias("word_chars"),
                (F.length(whole) - F.length(F.translate(whole, SYMBOLS, ""))).cast("long").alias("n_symbols"),
                F.size("_lines").cast("long").alias("n_lines"),
                (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
                F.when(F.col("_keyed").isNull(), 0).otherwise(covered).cast("long").alias("n_repeat_words")))
            .drop("_words", "_lines", "_runs", "_keyed"))


def base_failed(features: Column) -> Column:
    return ((features["n_words"] < MIN_WORDS)
            | (features["n_repeat_words"] * 100 > features["n_words"] * MAX_REPEAT_PCT))


def _shares(features: Column) -> dict[str, Column]:
    """The learned rules: names and the shares that they limit."""
    part = {"symbols": ("n_symbols", "word_chars"), "dup_lines": ("n_dup_lines", "n_lines"),
            "repeat_words": ("n_repeat_words", "n_words")}
    return {rule: F.coalesce(F.try_divide(features[a], features[b]), F.lit(0.0))
            for rule, (a, b) in part.items()}


def _log_tail(hits: Column, trials: Column, rate: float) -> Column:
    """Log of P(at most ``hits`` of ``trials``) for a binomial of ``rate``, summed exactly."""
    odds = rate / (1 - rate)
    first = trials * F.log1p(F.lit(-rate))
    start = F.struct(first.alias("term"), first.alias("sum"))

    def add(acc: Column, k: Column) -> Column:
        term = acc["term"] + F.log((trials - k + 1) / k * F.lit(odds))
        top = F.greatest(term, acc["sum"])
        return F.struct(term.alias("term"),
                        (top + F.log(F.exp(term - top) + F.exp(acc["sum"] - top))).alias("sum"))
    steps = F.when(hits > 0, F.sequence(F.lit(1), hits.cast("int"))).otherwise(F.array().cast("array<int>"))
    return F.aggregate(steps, start, add)["sum"]


def learn_cutoffs(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", stratum: str = "lang",
                  good: str = "quality", max_loss: float = MAX_LOSS, error: float = ERROR) -> DataFrame:
    """From measured documents, one row per stratum: ``cutoffs``, a map from rule to the largest share allowed.

    The row with ``common`` is for all strata without a row of their own.
    """
    measured = docs.select(F.col(id_col).alias("id"), F.col(stratum).alias("stratum"), "features")
    labelled = (labels.where(F.col(good).isNotNull() & F.col(id_col).isNotNull())
                .groupBy(F.col(id_col).alias("id")).agg(F.max(good).alias("good")))
    shares = _shares(F.col("features"))
    rows = (measured.where(~base_failed(F.col("features"))).join(labelled, "id")
            .select("stratum", "good", F.explode(F.map_from_arrays(
                F.array(*map(F.lit, shares)), F.array(*shares.values()))).alias("rule", "share")))
    tested = (rows.select("*", F.explode(F.array(*map(F.lit, CUTOFFS))).alias("cutoff"))
              .groupBy("stratum", "rule", "cutoff")
              .agg(F.count_if(F.col("good") == 1).alias("n_good"),
                   F.count_if((F.col("good") == 1) & (F.col("share") > F.col("cutoff"))).alias("lost"),
                   F.count_if((F.col("good") == 0) & (F.col("share") > F.col("cutoff"))).alias("caught")))
    strata = tested.select(F.count_distinct(F.struct("stratum")).alias("strata"))
    rate = max_loss / len(shares)  # so that all rules together stay below max_loss
    level = F.log(F.lit(error) / (F.col("strata") * len(shares)))
    few = F.col("n_good") * F.log1p(F.lit(-rate)) > level  # fails even if nothing is lost
    merged = (tested.crossJoin(F.broadcast(strata))  # one row: the number of strata
              .groupBy(few.alias("common"), F.when(~few, F.col("stratum")).alias("stratum"), "rule", "cutoff")
              .agg(*[F.sum(c).alias(c) for c in ("n_good", "lost", "caught")], F.max("strata").alias("strata")))
    risk = F.when(F.col("lost") < F.col("n_good") * rate, _log_tail(F.col("lost"), F.col("n_good"), rate))
    allowed = (F.col("caught") > F.col("lost")) & (risk <= level)
    best = merged.groupBy("common", "stratum", "rule").agg(
        F.max_by("cutoff", F.when(allowed, F.struct(F.col("caught") - F.col("lost"), "cutoff"))).alias("cutoff"))
    found = F.when(F.col("cutoff").isNotNull(), F.struct("rule", "cutoff"))
    return best.groupBy("common", "stratum").agg(F.map_from_entries(F.collect_list(found)).alias("cutoffs"))


def judge_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", stratum: str = "lang",
                  **options) -> DataFrame:
    """Add ``base_failed`` and ``kept`` to measured documents; existing columns of these names are replaced.

    ``docs`` comes from ``text_features``.  It is read twice, for the cutoffs and for
    the verdicts, so store it first.
    """
    cutoffs = learn_cutoffs(docs, labels, id_col, stratum, **options).agg(
        F.collect_list(F.struct("common", "stratum", "cutoffs")).alias("_learned"))
    own = F.filter("_learned", lambda x: ~x["common"] & x["stratum"].eqNullSafe(F.col(stratum)))
    common = F.filter("_learned", lambda x: x["common"])
    judged = (docs.crossJoin(F.broadcast(cutoffs))  # one row with the few strata that have enough labels
              .withColumn("_learned", F.coalesce(F.get(own, F.lit(0)), F.get(common, F.lit(0)))["cutoffs"]))
    above = [F.coalesce(share > F.col("_learned")[rule], F.lit(False))
             for rule, share in _shares(F.col("features")).items()]
    failed = base_failed(F.col("features"))
    return (judged.withColumn("base_failed", failed)
            .withColumn("kept", ~(failed | above[0] | above[1] | above[2])).drop("_learned"))

"""Licence scan: a trained paragraph classifier, confirmed by templates.

A paragraph is a line of a document.  Which lower-case words and word pairs of the
notices below it holds feeds a logistic regression over licence families and
ordinary text.  All paragraphs take part in training or calibration:

- Half of them train it, each as ordinary text and once more with a notice added;
  notices take turns, and are also learned alone.
- The other half calibrates it: a paragraph counts as a licence statement only
  above the score that all but ``FALSE_RATE`` of these ordinary paragraphs stay below.

Paragraphs with the same words and pairs of notices are one weighted training row.
The predicted family is confirmed if the paragraph holds at least ``CONFIRMED`` of
the word pairs of one of its notices; a statement that no notice confirms is an
unknown licence.

Null and empty texts have no paragraphs and no licence.  Repeated or null ids
are judged row by row.  All steps are DataFrame and Spark ML operations.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sharestats.llm.tables import freeze

# Usual notices of each licence family, in lower case without punctuation.
NOTICES = {
    "MIT": ["released under the mit license", "licensed under the mit license",
            "permission is hereby granted free of charge to any person obtaining a copy of this software"],
    "Apache": ["licensed under the apache license version 2 0",
               "you may not use this file except in compliance with the license"],
    "GPL": ["this work is licensed under the gnu general public license version 3",
            "under the terms of the gnu general public license as published by the free software foundation"],
    "LGPL": ["licensed under the gnu lesser general public license",
             "under the terms of the gnu lesser general public license"],
    "AGPL": ["licensed under the gnu affero general public license",
             "under the terms of the gnu affero general public license"],
    "BSD": ["licensed under the bsd license", "released under the bsd 3 clause license",
            "redistribution and use in source and binary forms with or without modification are permitted"],
    "MPL": ["subject to the terms of the mozilla public license", "licensed under the mozilla public license"],
    "CC BY": ["licensed under cc by 4 0", "licensed under a creative commons attribution 4 0 international license"],
    "CC BY-SA": ["licensed under cc by sa 4 0", "licensed under a creative commons attribution sharealike license"],
    "CC BY-NC": ["licensed under cc by nc 4 0", "licensed under a creative commons attribution noncommercial license"],
    "CC BY-ND": ["licensed under cc by nd 4 0", "licensed under a creative commons attribution noderivatives license"],
    "CC0": ["released under cc0 1 0 universal", "dedicated to the public domain under cc0"],
}
FAMILIES = list(NOTICES)
UNKNOWN = "unknown"
FALSE_RATE = 0.001
CONFIRMED = 0.7


def _pairs(notice: str) -> list[str]:
    words = notice.split()
    return sorted({f"{a} {b}" for a, b in zip(words, words[1:])})


def _notice_terms(notice: str) -> list[str]:
    return sorted({*notice.split(), *_pairs(notice)})


WORDS = sorted({word for family in FAMILIES for notice in NOTICES[family] for word in notice.split()})
TERMS = sorted({term for family in FAMILIES for notice in NOTICES[family] for term in _notice_terms(notice)})


def tokenize(paragraphs: DataFrame) -> DataFrame:
    """Add ``terms``: the distinct words and word pairs of notices that ``paragraph`` holds, sorted."""
    words = F.filter(F.split(F.lower("paragraph"), r"[^\p{L}\p{N}]+"), lambda w: w != "")

    def terms(known: Column) -> Column:
        after = F.slice(known, F.lit(2), F.greatest(F.size(known) - 1, F.lit(0)))
        pairs = F.zip_with(known, after, lambda a, b: F.concat(a, F.lit(" "), b))
        return F.concat(known, F.filter(pairs, lambda p: p.isin(TERMS)))

    # An array of one, so that the words are looked up once and not for each use of them.
    known = F.array(F.transform(words, lambda w: F.when(w.isin(WORDS), w)))
    return paragraphs.withColumn("terms", F.array_sort(F.array_distinct(F.array_compact(F.transform(known, terms)[0]))))


def _notice_share(families: list[str]) -> Column:
    """The largest part of a notice's word pairs found in ``terms``, over the notices of ``families``."""
    shares = []
    for pairs in (_pairs(n) for f in families for n in NOTICES[f]):
        shares.append(F.size(F.array_intersect("terms", F.array(*map(F.lit, pairs)))) / len(pairs))
    return F.greatest(F.lit(0.0), *shares)


def term_counts(paragraphs: DataFrame) -> DataFrame:
    """Rows (held_out, terms, n): how many ordinary paragraphs of each half hold exactly these terms."""
    held_out = F.pmod(F.xxhash64("paragraph"), F.lit(2)) == 1
    counts = (tokenize(paragraphs.where(F.length("paragraph") > 0)).groupBy(held_out.alias("held_out"), "terms")
              .agg(F.count("*").alias("n")))
    return freeze(counts).where(_notice_share(FAMILIES) < 0.5)


def train(paragraphs: DataFrame) -> tuple[LogisticRegressionModel, float]:
    """The classifier (class 0 is ordinary text) and the calibrated least score of a licence statement."""
    counts = term_counts(paragraphs)
    learned = counts.where("not held_out")
    notices = [(i + 1.0, _notice_terms(n)) for i, f in enumerate(FAMILIES) for n in NOTICES[f]]
    turns = F.array(*[F.struct(F.lit(label).alias("label"), F.array(*map(F.lit, terms)).alias("terms"))
                      for label, terms in notices])
    notice = F.get(turns, F.pmod(F.xxhash64("terms"), F.lit(len(notices))).cast("int"))
    stated = learned.select(notice.alias("notice"), "terms", "n").select(
        "notice.label", F.array_union("terms", "notice.terms").alias("terms"), "n")
    # Notices alone weigh as much as those in text.  With the empty text, even no paragraphs can be trained on.
    weight = (learned.agg(F.sum("n")).first()[0] or 0) / len(notices) + 1
    alone = counts.sparkSession.createDataFrame(
        [(0.0, [], 1.0), *[(*n, weight) for n in notices]], "label double, terms array<string>, n double")
    model = LogisticRegression(featuresCol="vector", labelCol="label", weightCol="n", regParam=1e-3, maxIter=40,
                               family="multinomial").fit(
        _vectors(learned.select(F.lit(0.0).alias("label"), "terms", "n").union(stated).union(alone)))
    # Scores up to 0.5 never count, and six digits bound the number of different ones.
    level = F.greatest(F.floor(F.col("score") * 1e6) / 1e6, F.lit(0.5))
    least = (score(counts.where("held_out"), model)
             .agg(F.percentile(level, F.lit(1 - FALSE_RATE), F.col("n")).alias("p")).first().p)
    return model, least or 0.5


def _vectors(tokenized: DataFrame) -> DataFrame:
    return CountVectorizerModel.from_vocabulary(TERMS, inputCol="terms", outputCol="vector", binary=True).transform(tokenized)


def score(tokenized: DataFrame, model: LogisticRegressionModel) -> DataFrame:
    """Add ``score``, the probability of any licence, and ``family``, the most likely one."""
    chances = model.transform(_vectors(tokenized)).withColumn("chances", vector_to_array("probability"))
    licensed = F.slice("chances", 2, len(FAMILIES))
    best = F.array_position(licensed, F.array_max(licensed)).cast("int")
    return (chances.withColumn("score", 1 - F.col("chances")[0])
            .withColumn("family", F.element_at(F.array(*map(F.lit, FAMILIES)), best))
            .drop("vector", "rawPrediction", "probability", "prediction", "chances"))


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per licence statement: id, line (from 0), paragraph, score, family or ``unknown``."""
    lines = docs.select(F.col(id_col).alias("id"), F.posexplode(F.split(text_col, "\n")).alias("line", "paragraph"))
    model, least = train(lines.select("paragraph"))
    found = score(tokenize(lines.where(F.length("paragraph") > 0)), model).where(F.col("score") > least)
    confirmed = F.lit(False)
    for family in FAMILIES:
        confirmed = F.when(F.col("family") == family, _notice_share([family]) >= CONFIRMED).otherwise(confirmed)
    return found.select(F.col("id").alias(id_col), "line", "paragraph", "score",
                        F.when(confirmed, F.col("family")).otherwise(UNKNOWN).alias("family"))

"""Estimate scores of texts from the words that go with high or low known scores."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from castdesk.functions.text import terms

# Texts are split into this many parts; each is estimated from the other parts.
FOLDS = 10
# Scored texts that must have a word, and that must lack it, to learn from it.
LEAST_TEXTS = 10
# A word counts if its texts' mean score is this many standard errors away from
# the other texts' mean.  Chance gets there about once in 500 million words.
LEAST_ERRORS = 6


def estimate_scores(texts: DataFrame) -> DataFrame:
    """``(podcast, positive, estimate)`` for texts with a known or NULL ``positive``.

    ``texts`` has one row ``(podcast, text, positive)`` per podcast.  An estimate
    is the mean score of other texts that have, or lack, the same telling words.
    A word weighs more the better it alone separates high from low scores.
    Without telling words it is the mean score of all other texts, and it is
    NULL if there are none.  A text's own score never enters its estimate.
    """
    score = F.col("positive").cast("long")
    sums = [F.count(score).alias("n"), F.sum(score).alias("s"), F.sum(score * score).alias("q")]
    rows = texts.select("podcast", "text", "positive",
                        (F.crc32(F.col("podcast").cast("binary")) % FOLDS).alias("fold"))
    total = rows.agg(*sums).first()

    def outside(whole, name: str, own: str):
        return (whole - F.coalesce(F.col(own), F.lit(0))).alias(name)

    folds = (texts.sparkSession.range(FOLDS).withColumnRenamed("id", "fold")
             .join(rows.groupBy("fold").agg(*sums), "fold", "left")
             .select("fold", *[outside(F.lit(total[c] or 0), f"{c}_all", c) for c in "nsq"]))
    words = rows.select("podcast", "fold", "positive",
                        F.explode(F.array_distinct(terms("text"))).alias("word"))
    own = words.filter(F.col("positive").isNotNull()).groupBy("word", "fold").agg(*sums)
    common = (own.groupBy("word").agg(*[F.sum(c).alias(f"{c}_word") for c in "nsq"])
              .filter(F.col("n_word") >= LEAST_TEXTS)
              .withColumn("fold", F.explode(F.expr(f"sequence(0L, {FOLDS - 1}L)"))))
    learnt = (common.join(own, ["word", "fold"], "left")
              .select("word", "fold", *[outside(F.col(f"{c}_word"), f"{c}_with", c) for c in "nsq"])
              .join(folds, "fold")
              .withColumns({f"{c}_without": F.col(f"{c}_all") - F.col(f"{c}_with") for c in "nsq"})
              .filter((F.col("n_with") >= LEAST_TEXTS) & (F.col("n_without") >= LEAST_TEXTS)))

    def spread(part: str):
        return F.col(f"q_{part}") - F.col(f"s_{part}") * F.col(f"s_{part}") / F.col(f"n_{part}")

    left = F.greatest(spread("with") + spread("without"), F.lit(1.0))
    telling = (learnt.withColumn("gain", spread("all") / left - 1)
               .filter(F.col("gain") * F.col("n_all") >= LEAST_ERRORS ** 2)
               .select("word", "fold", (F.col("gain") * F.col("gain")).alias("weight"),
                       (F.col("s_with") / F.col("n_with")).alias("having"),
                       (F.col("s_without") / F.col("n_without")).alias("lacking")))
    lacking = telling.groupBy("fold").agg(F.sum("weight").alias("weight"),
                                          F.sum(F.col("weight") * F.col("lacking")).alias("lacking"))
    having = (words.join(telling, ["word", "fold"]).groupBy("podcast")
              .agg(F.sum(F.col("weight") * (F.col("having") - F.col("lacking"))).alias("having")))
    others = F.lit(total["n"]) - F.col("positive").isNotNull().cast("long")
    mean = (F.lit(total["s"] or 0) - F.coalesce(score, F.lit(0))) / F.nullif(others, F.lit(0))
    by_words = (F.col("lacking") + F.coalesce("having", F.lit(0.0))) / F.col("weight")
    return (rows.join(lacking, "fold", "left").join(having, "podcast", "left")
            .select("podcast", "positive", F.round(F.coalesce(by_words, mean), 6).alias("estimate")))

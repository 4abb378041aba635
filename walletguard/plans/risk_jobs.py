"""Jobs for investigators: scores as true probabilities, and money that returns to its sender."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletguard.operators import scores as SC
from walletguard.session import materialise
from walletguard.sources import schema as S
from walletguard.sources import tables

#: Periods in a week.
WEEK = 28


# ------------------------------------------------------------- probabilities

def calibrate(scored: DataFrame, learning: DataFrame) -> DataFrame:
    """Add `probability` to `scored`, from the labelled scores of `learning`.

    The probability is the never-falling function of the score that is nearest
    to the labels (least squares), straight between learned scores and level
    outside them.  `learning` has score and label and is summed up by score
    first.  Rows without a score get none, and no row does when nothing can be learned.
    """
    steps = learning.where("score is not null and label is not null").groupBy("score").agg(
        F.avg("label").alias("label"), F.count("*").cast("double").alias("weight"))
    if steps.isEmpty():
        return scored.withColumn("probability", F.lit(None).cast("double"))
    model = IsotonicRegression(featuresCol="score", labelCol="label", weightCol="weight", predictionCol="probability").fit(steps)
    known = model.transform(scored.select("score").where("score is not null").distinct())
    return scored.join(known, "score", "left")


def calibrated_fraud_probability(spark: SparkSession, folder: str) -> DataFrame:
    """Each unlabelled transfer's blended score, its fraud probability, and the money at risk in it."""
    blend = SC.mean_blend(SC.clean_scores(tables.read_model_scores(spark, folder))).select(
        "split", S.ID, F.round(S.TARGET, 9).alias("score"))
    learning = blend.where("split = 'valid'").join(tables.read_train(spark, folder).select(S.ID, F.col(S.LABEL).cast("double").alias("label")), S.ID)
    scored = tables.read_test(spark, folder).select(S.ID, S.AMOUNT).join(blend.where("split = 'test'").drop("split"), S.ID, "left")
    return calibrate(scored, learning).select(S.ID, "score", "probability", (F.col("probability") * F.col(S.AMOUNT)).alias("money_at_risk"))


# --------------------------------------------------------------------- loops

def account_cycles(pairs: DataFrame) -> DataFrame:
    """(a, b, c) for accounts that pay each other in a ring: a pays b, b pays c, c pays a; each ring from each of its accounts.

    Two payments are joined only at the account of the ring with the fewest
    partners, so an account with very many partners never multiplies those
    who pay it with those it pays.
    """
    partners = pairs.select(F.explode(F.array("payer", "payee")).alias("account")).groupBy("account").agg(F.count("*").alias("n"))
    ranked = (pairs.join(partners.select(F.col("account").alias("payer"), F.struct("n", "account").alias("payer_rank")), "payer")
              .join(partners.select(F.col("account").alias("payee"), F.struct("n", "account").alias("payee_rank")), "payee"))
    into = ranked.where("payee_rank < payer_rank").select(F.col("payee").alias("a"), F.col("payer").alias("c"))
    out_of = ranked.where("payer_rank < payee_rank").select(F.col("payer").alias("a"), F.col("payee").alias("b"))
    closing = pairs.select(F.col("payer").alias("b"), F.col("payee").alias("c"))
    rings = into.join(out_of, "a").where("b <> c").join(closing, ["b", "c"])
    turns = [F.struct(*(F.col(x).alias(y) for x, y in zip(order, "abc"))) for order in ("abc", "bca", "cab")]
    return rings.select(F.explode(F.array(*turns)).alias("ring")).select("ring.*")


def find_loops(transfers: DataFrame, within: int = WEEK) -> DataFrame:
    """Two or three transfers in strictly later periods that bring money back to its first sender.

    Only accounts that both send and receive can be in a loop, so transfers to
    or from others are left out before anything is joined.  Repeated rows are
    transfers of their own.
    """
    sent = transfers.select(S.ID, "period", F.col(S.ORIGIN).alias("payer"), F.col(S.DESTINATION).alias("payee"), S.AMOUNT,
                            (F.coalesce(F.col(S.LABEL), F.lit(0)) == 1).cast("long").alias("fraud")).where("payer <> payee")
    sent = sent.join(sent.select(F.col("payee").alias("payer")).distinct(), "payer", "left_semi")
    sent = materialise(sent.join(sent.select(F.col("payer").alias("payee")).distinct(), "payee", "left_semi"))

    def leg(n: int, payer: str, payee: str) -> DataFrame:
        return sent.select(F.col("payer").alias(payer), F.col("payee").alias(payee), F.col("period").alias(f"p{n}"),
                           F.struct(S.ID, S.AMOUNT, "fraud").alias(f"t{n}"))

    two = leg(1, "a", "b").join(leg(2, "b", "a"), ["a", "b"]).where(f"p2 > p1 and p2 <= p1 + {within}")
    rings = account_cycles(sent.select("payer", "payee").distinct())
    three = (rings.join(leg(1, "a", "b"), ["a", "b"]).join(leg(2, "b", "c"), ["b", "c"]).where(f"p2 > p1 and p2 < p1 + {within}")
             .join(leg(3, "c", "a"), ["c", "a"]).where(f"p3 > p2 and p3 <= p1 + {within}"))

    def report(loops: DataFrame, n: int) -> DataFrame:
        amounts = [F.col(f"t{i}.{S.AMOUNT}") for i in range(1, n + 1)]
        known = F.lit(True)
        for amount in amounts:
            known &= amount.isNotNull()
        least, most = F.when(known, F.least(*amounts)), F.when(known, F.greatest(*amounts))
        return loops.select(
            F.col("a").alias("account"), F.col(f"t1.{S.ID}").alias("first_id"), F.col(f"t2.{S.ID}").alias("second_id"),
            (F.col(f"t3.{S.ID}") if n == 3 else F.lit(None).cast("string")).alias("third_id"),
            F.col("p1").cast("int").alias("first_period"), F.col(f"p{n}").cast("int").alias("last_period"),
            least.alias("returned_amount"), F.try_divide(least, most).alias("returned_share"),
            sum((F.col(f"t{i}.fraud") for i in range(2, n + 1)), F.col("t1.fraud")).alias("n_frauds"))

    return report(two, 2).unionByName(report(three, 3))


def circular_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Money that returns to its sender within a week through one or two other accounts."""
    test = tables.read_test(spark, folder).withColumn(S.LABEL, F.lit(None).cast("int"))
    return find_loops(tables.read_train(spark, folder).unionByName(test))


CIRCULAR_TRANSFERS_SQL = """
WITH t AS (SELECT id, period, origin_account AS o, destination_account AS d, amount AS m,
             CASE WHEN fraud_flag = 1 THEN 1 ELSE 0 END AS f FROM train_transfers
           UNION ALL SELECT id, period, origin_account, destination_account, amount, 0 FROM test_transfers),
s AS (SELECT * FROM t WHERE o <> d)
SELECT x.o AS account, x.id AS first_id, y.id AS second_id, CAST(NULL AS VARCHAR) AS third_id,
  x.period AS first_period, y.period AS last_period,
  CASE WHEN x.m + y.m IS NOT NULL THEN least(x.m, y.m) END AS returned_amount,
  CASE WHEN x.m + y.m IS NOT NULL THEN least(x.m, y.m) / NULLIF(greatest(x.m, y.m), 0) END AS returned_share,
  CAST(x.f + y.f AS BIGINT) AS n_frauds
FROM s x JOIN s y ON y.o = x.d AND y.d = x.o AND y.period > x.period AND y.period <= x.period + 28
UNION ALL
SELECT x.o, x.id, y.id, z.id, x.period, z.period,
  CASE WHEN x.m + y.m + z.m IS NOT NULL THEN least(x.m, y.m, z.m) END,
  CASE WHEN x.m + y.m + z.m IS NOT NULL THEN least(x.m, y.m, z.m) / NULLIF(greatest(x.m, y.m, z.m), 0) END,
  CAST(x.f + y.f + z.f AS BIGINT)
FROM s x JOIN s y ON y.o = x.d AND y.d <> x.o AND y.period > x.period
JOIN s z ON z.o = y.d AND z.d = x.o AND z.period > y.period AND z.period <= x.period + 28
"""

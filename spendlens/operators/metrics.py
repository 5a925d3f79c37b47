"""Exact ranking metrics computed without a global sort in one task.

* ``auroc`` counts, for every positive, the negatives scored below it
  (ties count one half). Rows collapse to distinct scores first; distinct
  scores fall into order-preserving value buckets (binade of the score times
  4096 steps inside it), bucket totals give the negatives below each bucket,
  and a window per bucket gives the negatives below each score inside it.
Both start Spark jobs: the distinct-score table (one row per distinct
score, not per prescriber) and the scored rows are checkpointed to the
shared folder before the passes that read them again.

* ``precision_at_top`` finds the k-th highest score exactly with
  :func:`kth_smallest`, then breaks ties at that score by id, again exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendlens.operators.ranking import kth_smallest, order_bucket, top_count
from spendlens.plans.workspace import shared_dir
from spendlens.profile import TOP_FRACTION


def auroc(scored: DataFrame, score: str = "score", label: str = "label") -> DataFrame:
    """One row: exact area under the ROC curve; null when a class is missing."""
    shared_dir(scored.sparkSession)
    per_score = (
        scored.where(F.col(score).isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col(score).cast("double").alias("_s"))
        .agg(
            F.count_if(F.col(label) == 1).alias("_pos"),
            F.count_if(F.col(label) != 1).alias("_neg"),
        )
        .withColumn("_b", order_bucket(F.col("_s")))
        .checkpoint(eager=True)
    )
    per_bucket = per_score.groupBy("_b").agg(F.sum("_neg").alias("_bneg"))
    before = Window.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.withColumn("_neg_before_bucket", F.coalesce(F.sum("_bneg").over(before), F.lit(0)))
    inside = Window.partitionBy("_b").orderBy("_s").rowsBetween(Window.unboundedPreceding, -1)
    ranked = per_score.join(per_bucket.select("_b", "_neg_before_bucket"), on="_b", how="inner").withColumn(
        "_neg_below", F.col("_neg_before_bucket") + F.coalesce(F.sum("_neg").over(inside), F.lit(0))
    )
    totals = ranked.agg(
        F.sum(F.col("_pos") * (F.col("_neg_below").cast("double") + F.col("_neg") * 0.5)).alias("_num"),
        F.sum("_pos").alias("_p"),
        F.sum("_neg").alias("_q"),
    )
    value = F.when((F.col("_p") > 0) & (F.col("_q") > 0), F.col("_num") / (F.col("_p") * F.col("_q")))
    return totals.select(value.cast("double").alias("auroc"))


def precision_at_top(scored: DataFrame, score: str = "score", label: str = "label", fraction: str = TOP_FRACTION,
                     order_key: Column | None = None) -> DataFrame:
    """One row: n, k = max(1, ceil(n f)) and the mean label of the k best-scored rows.

    Ties at the k-th score are broken by ``order_key`` ascending (default:
    the 10-digit npi read as a number, which orders like the text). Null
    precision when there are no rows. Starts a few small jobs; only the
    resulting scalars reach the driver.
    """
    spark = scored.sparkSession
    key = order_key if order_key is not None else F.col("npi").cast("bigint")
    rows = scored.select(F.col(score).cast("double").alias("_s"), F.col(label).alias("_y"), key.alias("_id"))
    # The selection reads its input several times; a reliable checkpoint in
    # the shared folder computes the scores once and survives lost executors.
    shared_dir(spark)
    rows = rows.checkpoint(eager=True)
    out_schema = "n bigint, k bigint, precision double"
    k_of = top_count(fraction)
    # The k-th highest score is the (n - k + 1)-th smallest.
    sel = kth_smallest(rows, "_s", lambda n: n - k_of(n) + 1).first()
    n = int(sel["n"]) if sel is not None else 0
    if n == 0:
        return spark.createDataFrame([(0, 1, None)], out_schema)
    k = n - int(sel["k"]) + 1
    cut = sel["kth"]
    at = rows.agg(
        F.count_if(F.col("_s") > cut).alias("above"),
        F.count_if(F.col("_s") == cut).alias("tied"),
        F.coalesce(F.sum(F.when(F.col("_s") > cut, F.col("_y"))), F.lit(0)).alias("hits_above"),
        F.coalesce(F.sum(F.when(F.col("_s") == cut, F.col("_y"))), F.lit(0)).alias("hits_tied"),
    ).first()
    need = k - int(at["above"])
    if need >= int(at["tied"]):
        hits = int(at["hits_above"]) + int(at["hits_tied"])
    else:
        ties = rows.where(F.col("_s") == cut)
        target = spark.createDataFrame([(need,)], "k bigint")
        last_id = kth_smallest(ties, "_id", target).first()["kth"]
        chosen = ties.where(F.col("_id") <= F.lit(last_id)).agg(F.coalesce(F.sum("_y"), F.lit(0))).first()[0]
        hits = int(at["hits_above"]) + int(chosen)
    return spark.createDataFrame([(n, k, hits / k)], out_schema)

"""Customer segments by recency, frequency and spend (RFM), with k-means.

Per-customer features come from one partial aggregate. Spark MLlib's k-means
then iterates over the distributed feature table until the centres move less
than `tol`; only the k centres travel to the driver between iterations. Segment ids are ranked by the centres' mean spend,
1 being the most valuable, so they keep their meaning across runs.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillflow.sources.warehouse import scratch_root

# The largest number of rounds that k-means takes.
MOST_ROUNDS = 2**31 - 1


def rfm_features(processed: DataFrame, as_of: date | None = None) -> DataFrame:
    """Recency (days since the last purchase), frequency and monetary value per customer."""
    per_customer = processed.groupBy("customer_id").agg(
        F.max("sale_date").alias("last_date"),
        F.count(F.lit(1)).cast("bigint").alias("frequency"),
        F.sum("total_amount").cast("decimal(28,2)").alias("monetary"),
    )
    if as_of is None:
        ref = processed.agg(F.max("sale_date").alias("_ref"))
    else:
        ref = processed.sparkSession.createDataFrame([(as_of,)], "_ref date")
    return per_customer.crossJoin(F.broadcast(ref)).select(
        "customer_id",
        F.datediff("_ref", "last_date").cast("int").alias("recency_days"),
        "frequency",
        "monetary",
    )


def customer_segments(
    processed: DataFrame, k: int = 4, max_iter: int | None = None, tol: float = 1e-4, seed: int = 7, as_of: date | None = None
) -> DataFrame:
    """One row per customer with its RFM features and segment (1..k).

    Iterates until the segments settle. With `max_iter`, segments that haven't settled
    after so many rounds are an error. Without sales there are no customers to segment."""
    if int(k) < 1:
        raise ValueError(f"k must be at least 1, got {k!r}")
    if processed.isEmpty():
        return rfm_features(processed, as_of).withColumn("segment", F.lit(None).cast("int"))
    feats = rfm_features(processed, as_of).select(
        "*",
        F.col("recency_days").cast("double").alias("_r"),
        F.log1p(F.col("frequency").cast("double")).alias("_f"),
        F.log1p(F.greatest(F.col("monetary").cast("double"), F.lit(0.0))).alias("_m"),
    )
    vec = VectorAssembler(inputCols=["_r", "_f", "_m"], outputCol="_raw").transform(feats)
    scaled = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(vec).transform(vec)
    # k-means reads the features once per iteration: materialise them in the
    # shared checkpoint folder so a lost executor costs a re-read, not a
    # recomputation of the aggregate.
    scratch_root(processed.sparkSession)
    scaled = scaled.checkpoint(eager=True)
    # One round more than allowed tells whether the last allowed one settled the centres.
    rounds = MOST_ROUNDS if max_iter is None else int(max_iter) + 1
    model = KMeans(
        k=int(k), maxIter=rounds, tol=float(tol), seed=int(seed), featuresCol="_features", predictionCol="_cluster"
    ).fit(scaled)
    if max_iter is not None and model.summary.numIter > int(max_iter):
        raise RuntimeError(f"the segments haven't settled after {max_iter} rounds")
    assigned = model.transform(scaled).select("customer_id", "recency_days", "frequency", "monetary", "_cluster")
    ranks = (
        assigned.groupBy("_cluster")
        .agg(F.avg(F.col("monetary").cast("double")).alias("_mean_spend"))
        .select("_cluster", F.row_number().over(Window.orderBy(F.desc("_mean_spend"), "_cluster")).cast("int").alias("segment"))
    )
    # At most k rows: a broadcast of proven size.
    return assigned.join(F.broadcast(ranks), "_cluster").select("customer_id", "recency_days", "frequency", "monetary", "segment")

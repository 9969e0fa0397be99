"""What customers buy together on one day."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillflow.operators.cleaning import LABEL_DEFAULTS


# Products of a basket that are paired with as many others in one step.
BLOCK = 500


def product_pairs(kinds: DataFrame, block: int = BLOCK) -> DataFrame:
    """(product_a, product_b, n) for every two products of each sorted set `products`.

    The pairs grow with the square of a basket, so a set is cut into blocks, and each two
    blocks are paired on their own. They are spread over the tasks, so that the basket of a
    marketplace account that buys everything doesn't occupy a single one."""
    starts = F.sequence(F.lit(1), F.size("products"), F.lit(block))
    firsts = kinds.where(F.size("products") > 1).select("products", "n", F.explode(starts).alias("i"))
    both = firsts.select("products", "n", "i", F.explode(F.filter(starts, lambda j: j >= F.col("i"))).alias("j"))
    blocks = both.select("n", F.slice("products", F.col("i"), block).alias("a"), F.slice("products", F.col("j"), block).alias("b"))
    spread = blocks.repartition("a", "b")
    return (
        spread.select("n", "b", F.explode("a").alias("product_a"))
        .select("product_a", F.explode("b").alias("product_b"), "n")
        .where(F.col("product_a") < F.col("product_b"))
    )


def products_bought_together(processed: DataFrame) -> DataFrame:
    """How much more often than chance two products share a basket.

    A basket is what one customer bought on one day, each product once. Sales without a
    known customer or product are left out. `lift` is 1 where two products meet as often
    as chance has it. Baskets of the same products are counted together before pairs are
    made, so pairs come from the different product sets, not from every basket.
    """
    known = processed.where(
        (F.col("customer_id") != LABEL_DEFAULTS["customer_id"]) & (F.col("product_name") != LABEL_DEFAULTS["product_name"])
    )
    baskets = known.groupBy("customer_id", "sale_date").agg(F.array_sort(F.collect_set("product_name")).alias("products"))
    kinds = baskets.groupBy("products").agg(F.count(F.lit(1)).alias("n"))

    total = kinds.agg(F.sum("n").alias("_all"))
    single = kinds.select(F.explode("products").alias("product"), "n").groupBy("product").agg(F.sum("n").alias("baskets"))
    both = product_pairs(kinds).groupBy("product_a", "product_b").agg(F.sum("n").alias("baskets_both"))
    lift = F.col("baskets_both").cast("double") * F.col("_all") / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return (
        both.join(single.select(F.col("product").alias("product_a"), F.col("baskets").alias("baskets_a")), "product_a")
        .join(single.select(F.col("product").alias("product_b"), F.col("baskets").alias("baskets_b")), "product_b")
        .crossJoin(F.broadcast(total))
        .select("product_a", "product_b", "baskets_a", "baskets_b", "baskets_both", lift.alias("lift"))
    )

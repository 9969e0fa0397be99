"""Connected components of a distributed graph.

Alternates the large-star and small-star steps (Kiveris et al., Connected
Components in MapReduce and Beyond, 2014) until the links are stars around the
smallest node of each component. Links stay in Spark; each round is written to
the shared checkpoint folder, so a lost executor costs a re-read.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillflow.llm.buckets import lookup
from tillflow.sources.warehouse import scratch_root


def _settled(links: DataFrame) -> tuple[DataFrame, tuple]:
    """The links written to the checkpoint folder, and their count and checksum."""
    seen = Observation(f"links_{uuid.uuid4().hex}")
    summed = F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))
    written = links.observe(seen, F.count(F.lit(1)).alias("n"), summed.alias("sum")).checkpoint(eager=True)
    return written, (seen.get["n"], seen.get["sum"])


def connected_components(links: DataFrame) -> DataFrame:
    """From links (a, b) of bigint nodes: (node, component) for every node that
    is linked to a smaller one; component is the smallest node it reaches.

    Nodes that are missing from the result are the smallest of their component
    or have no link. Null ends, loops and repeated links do no harm.
    """
    scratch_root(links.sparkSession)
    ordered = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    stars, state = _settled(ordered)
    while state[0]:
        ends = stars.union(stars.select("low", "high"))
        lowest = ends.groupBy(F.col("high").alias("_node")).agg(F.least(F.min("low"), F.first("high")).alias("_lowest"))
        large = lookup(stars, "low", lowest, "_node").select("high", F.col("_lowest").alias("low")).distinct()
        nearest = large.groupBy(F.col("high").alias("_node")).agg(F.min("low").alias("_lowest"))
        joined = lookup(large, "high", nearest, "_node")
        rest = joined.where("low <> _lowest").select(F.col("low").alias("high"), F.col("_lowest").alias("low"))
        small = rest.union(joined.select("high", F.col("_lowest").alias("low"))).distinct()
        stars, after = _settled(small)
        if after == state:
            break
        state = after
    return stars.select(F.col("high").alias("node"), F.col("low").alias("component"))

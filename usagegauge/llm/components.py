"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from usagegauge.llm.tables import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each id: columns ``id`` and ``component``.

    ``links`` has the columns ``a`` and ``b``; only ids with links appear in the
    result.  Each round every id takes the smallest label among its neighbours
    and then the label of that label, so chains shorten fast.  Rounds go on
    until no label changes.
    """
    both = written(links.where("a <> b").select("a", "b")
                   .union(links.where("a <> b").select(F.col("b"), F.col("a"))).distinct(), "links")
    labels = written(both.groupBy(F.col("a").alias("id")).agg(F.min("b").alias("m"))
                     .select("id", F.least("id", "m").alias("component")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("id", "b"), "b")
                .groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near")))
        lower = labels.join(near, "id").select("id", F.least("component", "near").alias("to"), "component")
        up = labels.select(F.col("id").alias("to"), F.col("component").alias("above"))
        new = written(lower.join(up, "to").select("id", F.col("above").alias("component"),
                                                  (F.col("above") < F.col("component")).alias("changed")), "labels")
        labels = new.select("id", "component")
        if new.where("changed").isEmpty():
            return labels

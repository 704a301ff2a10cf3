"""Connected components."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import least

from skyledger.operators.execution import materialize


def connected_components(edges: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Label each non-isolated ``node`` with the minimum node ID in its ``component``, ignoring edge direction.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). They never increase the edge count and reduce even a long chain to a star in a few iterations.
    """
    min_neighbour = F.min("dst").over(Window.partitionBy(*group_cols, "src"))
    current_edges = edges.select(*group_cols, "src", "dst").filter("src != dst")
    while True:
        large_star = (
            current_edges.selectExpr(
                *group_cols, "stack(2, src, dst, dst, src) AS (src, dst)"
            )
            .withColumn("hub", least("src", min_neighbour))
            .filter("dst > src")
            .selectExpr(*group_cols, "dst AS src", "hub AS dst", "hub != src AS moved")
        )
        small_star = large_star.withColumn("hub", min_neighbour).selectExpr(
            *group_cols,
            "IF(dst = hub, src, dst) AS src",
            "hub AS dst",
            "moved OR dst != hub AS moved"
        )
        current_edges = materialize(
            small_star.groupBy(*group_cols, "src", "dst").agg(
                F.max("moved").alias("moved")
            )
        )
        if current_edges.filter("moved").isEmpty():
            return current_edges.selectExpr(
                *group_cols, "explode(array(src, dst)) AS node", "dst AS component"
            ).distinct()

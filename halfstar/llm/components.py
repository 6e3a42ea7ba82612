"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from halfstar.session import new_run_dir, stage


def connected_components(links: DataFrame) -> DataFrame:
    """The least node of each linked node's component: node, component.

    links has the long columns a and b. In each pass a node takes the least label among
    its own and its neighbours', then the label of that label, so labels cross a
    component in few passes. All tables stay distributed; each pass writes its labels
    to the shared folder. Without links the result is empty.
    """
    folder = new_run_dir(links.sparkSession, "components")
    both = links.select("a", "b").union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    both = stage(both.distinct(), f"{folder}/links")
    labels = stage(both.groupBy(F.col("a").alias("node")).agg(F.least("node", F.min("b")).alias("label")),
                   f"{folder}/labels-0")
    step, changed = 0, 1
    while changed:
        step += 1
        near = both.join(labels, both.b == labels.node).groupBy("a").agg(F.min("label").alias("near"))
        hooked = labels.join(near, labels.node == near.a).select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label"))
        roots = labels.select(F.col("node").alias("root"), F.col("label").alias("further"))
        labels = stage(hooked.join(roots, hooked.label == roots.root, "left").select(
            "node", "old", F.least("label", "further").alias("label")), f"{folder}/labels-{step}")
        changed = labels.filter("label != old").limit(1).count()
        labels = labels.select("node", "label")
    return labels.withColumnRenamed("label", "component")

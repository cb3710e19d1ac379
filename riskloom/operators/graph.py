"""Connected components by contraction, and the rings of accounts that share devices.

Each round joins every label to its smallest neighbouring label, follows those
steps twice over, and maps the links onto the new labels.  Links inside one
label disappear, so the graph that is left shrinks fast, also on long chains,
and the loop ends when no link is left.  Labels only fall and always name a
member of the component, so each ends as its component's smallest node.

A device shared by a large share of all customers makes the joins on it
skewed: the smallest neighbour is a partial-then-final aggregate, and adaptive
execution splits the skewed join partitions.  Every round's labels and links
are stored in the cluster's shared folder, so lineage stays one round deep and
a lost executor recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.operators.lineage import materialize


def _follow(steps: DataFrame) -> DataFrame:
    """Each step (a, b) lengthened by the step that begins at b."""
    on = steps.select(F.col("a").alias("b"), F.col("b").alias("c"))
    return steps.join(on, "b", "left").select("a", F.coalesce("c", "b").alias("b"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label) for every node of `edges`, whose two columns hold linked nodes.

    The label is the smallest node of the component.  Edges with a NULL end are
    ignored; repeated edges and loops do no harm.
    """
    a, b = (F.col(f"`{c}`") for c in edges.columns)
    edges = edges.select(a.alias("a"), b.alias("b")).where("a is not null and b is not null")
    both = materialize(edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct(), "links")
    labels = both.select(F.col("a").alias("node")).distinct().withColumn("label", F.col("node"))
    links = both.where("a != b")
    while not links.isEmpty():
        steps = links.groupBy("a").agg(F.min("b").alias("b")).where("b < a")
        steps = materialize(_follow(_follow(steps)), "steps")
        to = lambda old: steps.select(F.col("a").alias(old), F.col("b").alias("_new"))
        move = lambda df, c: df.join(to(c), c, "left").withColumn(c, F.coalesce("_new", c)).drop("_new")
        labels = materialize(move(labels, "label"), "labels")
        links = materialize(move(move(links, "a"), "b").where("a != b").distinct(), "links")
    return labels


def customer_device_components(pairs: DataFrame, customer_col: str, device_col: str) -> tuple[DataFrame, DataFrame]:
    """Label customers and devices with their component's smallest customer id.

    `pairs` holds one row per use of a device (repeats allowed, NULLs ignored).
    Returns (customer labels (customer_col, label), device labels (device_col, label)).
    """
    used = materialize(
        pairs.where(F.col(customer_col).isNotNull() & F.col(device_col).isNotNull())
        .select(F.col(customer_col).alias("node"), F.col(device_col).alias("device"))
        .distinct(),
        "ring-edges",
    )
    # A device links all its customers, so linking each to the smallest of them is enough.
    first = used.groupBy("device").agg(F.min("node").alias("first"))
    labels = connected_components(used.join(first, "device").select("node", "first"))
    devices = first.join(labels, F.col("first") == F.col("node")).select(F.col("device").alias(device_col), "label")
    return labels.select(F.col("node").alias(customer_col), "label"), devices


def device_sharing_rings(tx: DataFrame) -> DataFrame:
    """Per customer in the graph: ring_id, customers and devices in its ring."""
    customers, devices = customer_device_components(tx, "customer_id", "device_id")
    ring_customers = customers.groupBy("label").agg(F.count(F.lit(1)).alias("ring_customers"))
    ring_devices = devices.groupBy("label").agg(F.count(F.lit(1)).alias("ring_devices"))
    sizes = ring_customers.join(ring_devices, "label")
    return customers.join(sizes, "label").select(
        "customer_id",
        F.col("label").cast("long").alias("ring_id"),
        F.col("ring_customers").cast("long"),
        F.col("ring_devices").cast("long"),
    )

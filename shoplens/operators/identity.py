"""Identity stitching: device ids, account ids and emails linked into persons.

Every raw row links all of its non-NULL identifiers, labelled
``anonymous_id:<id>``, ``user_id:<id>`` and ``email:<lower-cased email>``.
Persons are the connected components of that graph, named by their least
label in binary string order.

Components are found with iterative minimum-label propagation plus pointer
jumping (each node adopts the label of its label), which needs a number of
rounds logarithmic in the component diameter in practice. Each round is two
joins and one aggregation. Its tables are written to the session's shared
checkpoint directory and replace those of the round before, so a lost executor
only recomputes a part of the current round. Hot nodes (a kiosk account linked
to many devices) and the labels of huge components make the joins skewed;
Spark's adaptive execution splits their partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplens.sinks.locations import StepTables


def _label_parts() -> list[Column]:
    return [
        F.concat(F.lit("anonymous_id:"), F.col("anonymous_id")),
        F.concat(F.lit("user_id:"), F.col("user_id")),
        F.concat(F.lit("email:"), F.lower(F.col("email"))),
    ]


def _labels(df: DataFrame) -> Column:
    """Array of the row's non-NULL identifier labels, in the order device, account, email."""
    return F.filter(F.array(*_label_parts()), lambda x: x.isNotNull())


def identity_links(*inputs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct identifier nodes and distinct undirected links from raw rows.

    A row with identifiers ``[a, b, c]`` yields the links ``a-b`` and ``a-c``,
    which connect the same nodes as all three pairs.
    """
    labelled = None
    for df in inputs:
        part = df.select(_labels(df).alias("ids"))
        labelled = part if labelled is None else labelled.unionByName(part)
    nodes = labelled.select(F.explode("ids").alias("node")).distinct()
    links = (
        labelled.where(F.size("ids") >= 2)
        .select(F.get(F.col("ids"), 0).alias("src"), F.explode(F.slice("ids", 2, 2)).alias("dst"))
        .where(F.col("src") != F.col("dst"))
    )
    both_ways = links.unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct()
    return nodes, both_ways


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Least node of each node's component, as ``(node, label)``.

    ``edges`` must hold both directions of every link. Labels only ever fall, so
    the rounds end when none changes.
    """
    tables = StepTables(nodes.sparkSession, "components")
    edges = tables.store("edges", edges)
    labels = tables.store("labels", nodes.select("node", F.col("node").alias("label")))
    changed = True
    while changed:
        offered = edges.join(labels, edges["src"] == labels["node"]).select(
            F.col("dst").alias("node"), F.lit(None).cast("string").alias("old"), "label"
        )
        lowest = tables.store(
            "lowest",
            labels.select("node", F.col("label").alias("old"), "label")
            .unionByName(offered)
            .groupBy("node")
            .agg(F.max("old").alias("old"), F.min("label").alias("label")),
        )
        parents = lowest.select(F.col("node").alias("label"), F.col("label").alias("parent_label"))
        jumped = lowest.join(parents, "label", "left").select(
            "node", "old", F.least("label", "parent_label").alias("label")
        )
        labels = tables.store("labels", jumped)
        changed = not labels.where(F.col("label") != F.col("old")).isEmpty()
    tables.remove("edges")
    tables.remove("lowest")
    return labels.select("node", "label")


def identity_stitching(*raw_inputs: DataFrame) -> DataFrame:
    """One row per identifier: its type, value, person id and the person's node count."""
    nodes, edges = identity_links(*raw_inputs)
    labels = connected_components(nodes, edges)
    # Stored, so that the join shuffles both sides and can split the label of a huge component.
    sizes = StepTables(labels.sparkSession, "component-sizes").store(
        "sizes", labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    )
    split = F.split(F.col("node"), ":", 2)
    return labels.join(sizes, "label").select(
        split[0].alias("id_type"),
        split[1].alias("id_value"),
        F.col("label").alias("person_id"),
        F.col("component_size"),
    )


def _node_rows(df: DataFrame, kind: str, dkey: str, ts: str | None, value: str | None) -> DataFrame:
    """Fact rows tagged with their first non-NULL identifier label (all share one person)."""
    return df.select(
        F.coalesce(*_label_parts(), F.concat(F.lit("none:"), F.coalesce(F.col(dkey), F.lit("")))).alias("_node"),
        F.lit(kind).alias("kind"),
        F.col(dkey).alias("dkey"),
        (F.col(ts) if ts else F.lit(None).cast("timestamp")).alias("timestamp"),
        (F.col(value) if value else F.lit(None).cast("double")).alias("order_value"),
    )


def stitched_user_stats(
    fact_events: DataFrame,
    fact_orders: DataFrame,
    persons: DataFrame,
) -> DataFrame:
    """Sessions, events, orders and revenue per stitched person, order-only persons included.

    Events and orders are stacked with a kind tag and a "distinct key" (the
    session id of an event, the order id of an order) and pre-aggregated per
    (identifier, kind, distinct key) before anything is joined, so the join
    with the person map moves partial aggregates, not fact rows. Grouping by
    (person, kind, distinct key) and then by person yields both distinct counts
    without duplicating rows for a second distinct aggregate. Rows without any
    identifier form the NULL person; a label that no person has spreads them
    over the tasks of the join.
    """
    stacked = _node_rows(fact_events, "e", "session_id", "timestamp", None).unionByName(
        _node_rows(fact_orders, "o", "order_id", None, "order_value")
    )
    per_node = stacked.groupBy("_node", "kind", "dkey").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"),
        F.sum("order_value").alias("revenue"),
    )
    people = persons.select(
        F.concat(F.col("id_type"), F.lit(":"), F.col("id_value")).alias("_node"), F.col("person_id")
    )
    per_key = (
        per_node.join(people, "_node", "left")
        .groupBy("person_id", "kind", "dkey")
        .agg(
            F.sum("rows").alias("rows"),
            F.min("first_ts").alias("first_ts"),
            F.max("last_ts").alias("last_ts"),
            F.sum("revenue").alias("revenue"),
        )
    )
    is_event = F.col("kind") == "e"
    is_order = F.col("kind") == "o"
    return per_key.groupBy("person_id").agg(
        F.coalesce(F.sum(F.when(is_event, F.col("rows"))), F.lit(0)).cast("long").alias("total_events"),
        F.count_if(is_event & F.col("dkey").isNotNull()).cast("long").alias("total_sessions"),
        F.min("first_ts").alias("event_first_timestamp"),
        F.max("last_ts").alias("event_last_timestamp"),
        F.count_if(is_order & F.col("dkey").isNotNull()).cast("long").alias("total_orders"),
        F.sum(F.when(is_order, F.col("revenue"))).alias("total_revenue"),
    )

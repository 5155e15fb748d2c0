"""Identity resolution across user IDs, billing profile IDs and device IDs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventmill.folders import materialize
from eventmill.functions.json_fields import FieldType, with_parsed_json
from eventmill.operators.components import EDGES_PER_TASK, connected_components
from eventmill.operators.skew import lookup_join
from eventmill.sizes import ensure_parallelism


def stitch_identities(
    subscription_rows: DataFrame,
    records: DataFrame,
    edges_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Map each ID to its connected component, labeled by the component's smallest ``kind:value``.

    IDs that appear in the same row are linked, as are user and billing IDs with the same value.
    """
    json_schema = {"user_id": FieldType.TEXT, "user_pseudo_id": FieldType.TEXT}
    parsed = with_parsed_json(ensure_parallelism(records), "ids", "body", json_schema)
    id_pairs = materialize(
        subscription_rows.select(
            _build_node_id("user", "user_id"), _build_node_id("billing", "profile_id")
        )
        .union(
            parsed.select(
                _build_node_id("user", "ids.user_id"),
                _build_node_id("device", "ids.user_pseudo_id"),
            )
        )
        .toDF("node", "other")
        .distinct()
    )
    same_value_edges = (
        _split_node_id(id_pairs.selectExpr("explode(array(node, other)) AS node"))
        .filter("id_kind IN ('user', 'billing')")
        .groupBy("id_value")
        .agg(
            F.expr(
                "bool_or(id_kind = 'user') AND bool_or(id_kind = 'billing') AS is_both"
            )
        )
        .filter("is_both")
        .select(
            _build_node_id("user", "id_value"), _build_node_id("billing", "id_value")
        )
    )
    edges = id_pairs.dropna(how="all").union(same_value_edges)
    nodes = _split_node_id(connected_components(edges, edges_per_task))
    identities = nodes.groupBy("component").agg(
        F.min("node").alias("identity_id"),
        F.count("*").alias("n_ids"),
        F.count_if(F.col("id_kind") == "user").alias("n_users"),
    )
    return lookup_join(nodes, identities, ["component"]).drop("node", "component")


def _build_node_id(kind: str, column: str) -> Column:
    return F.expr(f"'{kind}:' || nullif({column}, '')")


def _split_node_id(nodes: DataFrame) -> DataFrame:
    parts = F.split("node", ":", 2)
    return nodes.withColumns({"id_kind": parts[0], "id_value": parts[1]})

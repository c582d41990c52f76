"""Identity resolution: transitively link devices and attribution IDs across reinstalls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playtally.functions import events as ev
from playtally.functions.text import trim_to_null
from playtally.operators.graph import ROWS_PER_SALT, connected_components
from playtally.operators.skew import with_group_aggregates
from playtally.scratch import checkpointed


def identity_clusters(
    events: DataFrame, rows_per_salt: int = ROWS_PER_SALT
) -> DataFrame:
    """Return each device's ``cluster_id`` and the cluster's device and attribution ID counts.

    The cluster ID is its minimum device ID. Only IDs shared by multiple devices become edges, so
    connected components runs on a small subset of devices. Each key is salted across one task per
    ``rows_per_salt`` links or edges, based on their total count.
    """
    links = checkpointed(
        events.filter("user_pseudo_id IS NOT NULL")
        .select(
            F.col("user_pseudo_id").alias("user_id"), ev.attribution_id().alias("af_id")
        )
        .distinct()
        .withColumn("af_id", trim_to_null("af_id"))
    )
    salts = 1 + links.count() // rows_per_salt
    attributed = links.filter("af_id IS NOT NULL")
    with_min = with_group_aggregates(
        attributed, "af_id", ["user_id"], {"least": (F.min, "user_id")}, salts
    )

    edges = with_min.filter("user_id != least").selectExpr(
        "user_id AS high", "least AS low"
    )
    components = connected_components(edges, rows_per_salt)

    # Assign each attribution ID to its minimum device ID so that it is counted only once.
    assigned_ids = with_min.filter("user_id = least").select("user_id", "af_id")
    devices = (
        assigned_ids.unionByName(links.select("user_id"), allowMissingColumns=True)
        .groupBy("user_id")
        .agg(F.count_distinct("af_id").alias("owned_ids"))
        .join(components.selectExpr("high AS user_id", "low"), "user_id", "left")
        .selectExpr("user_id", "coalesce(low, user_id) AS cluster_id", "owned_ids")
    )
    sizes = {"devices": (F.sum, F.lit(1)), "attribution_ids": (F.sum, "owned_ids")}
    clusters = with_group_aggregates(
        checkpointed(devices), "cluster_id", ["user_id"], sizes, salts
    )
    return clusters.select("user_id", "cluster_id", *sizes)

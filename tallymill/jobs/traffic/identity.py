"""Identity resolution for IP addresses linked by shared user ids."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.operators.components import connected_components
from tallymill.operators.joins import join, with_group_aggregates
from tallymill.plans.reuse import saved


def resolve_identities(views: DataFrame) -> DataFrame:
    """Map each non-empty `ip` to its group's minimum IP (`group_ip`) and `group_size`.

    Groups are the connected components of IPs linked by shared user ids. Each of a user's IPs gets
    one edge to that user's minimum IP, which connects them without generating all pairs.
    """
    views_with_ip = views.filter(F.col("ip") != "")
    ip_user_pairs = saved(views_with_ip.select("ip", "user_id").distinct(), "sightings")
    signed_in = ip_user_pairs.filter(F.col("user_id") != "")
    multi_ip_users = (
        signed_in.groupBy("user_id")
        .agg(F.min("ip").alias("first_ip"), F.count("*").alias("addresses"))
        .filter(F.col("addresses") > 1)
    )
    edges = join(signed_in, multi_ip_users, ["user_id"], right_is_unique=True).select(
        "ip", "first_ip"
    )
    components = connected_components(edges.toDF("a", "b")).withColumnRenamed(
        "node", "ip"
    )
    groups = with_group_aggregates(
        components,
        ["component"],
        F.min("ip").alias("group_ip"),
        F.count("*").alias("group_size"),
    )
    return (
        ip_user_pairs.select("ip")
        .distinct()
        .join(groups, "ip", "left")
        .select(
            "ip",
            F.coalesce("group_ip", "ip").alias("group_ip"),
            F.coalesce("group_size", F.lit(1)).alias("group_size"),
        )
    )

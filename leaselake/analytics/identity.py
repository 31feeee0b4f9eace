"""Entity resolution for property ids that refer to the same building."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    count,
    explode,
    isnotnull,
    length,
    lit,
    regexp_replace,
    when,
)

from leaselake.functions.text import empty_to_null, to_lower_alphanumeric
from leaselake.operators.graph import find_connected_components
from leaselake.operators.keyed import null_safe_join
from leaselake.workspace import materialize

MIN_PHONE_DIGITS = 7


def build_identity_clusters(history: DataFrame) -> DataFrame:
    """Cluster property ids that are transitively linked by a shared phone number or address."""
    phone = regexp_replace("tel", "[^0-9]+", "")
    # The normalized address never contains '@', so distinct (address, zip) pairs cannot collide.
    street = empty_to_null(to_lower_alphanumeric("address"))
    address = concat(street, lit("@"), empty_to_null("zip"))
    match_keys = array(when(length(phone) >= MIN_PHONE_DIGITS, phone), address)
    contacts = history.select("id", "tel", "address", "zip").distinct()
    id_keys = materialize(
        contacts.select("id", explode(match_keys).alias("mark")), "marks"
    )

    # Linking each id to the smallest id with its key gives the same components as all pairs would.
    non_null_keys = id_keys.filter(isnotnull("mark"))
    min_ids = non_null_keys.groupBy("mark").agg(F.min("id").alias("first_id"))
    components = find_connected_components(
        null_safe_join(non_null_keys, min_ids, ["mark"]).select("id", "first_id")
    )

    members = components.toDF("id", "cluster_id").union(id_keys.select("id", "id"))
    members = members.groupBy("id").agg(F.min("cluster_id").alias("cluster_id"))
    cluster_sizes = members.groupBy("cluster_id").agg(count("*").alias("cluster_size"))
    return null_safe_join(members, cluster_sizes, ["cluster_id"])

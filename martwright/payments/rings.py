"""Detection of user rings that pay from shared IP addresses, a sign of voucher abuse."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if

from martwright.functions.rules import used_voucher
from martwright.operators.components import group_by_shared_values
from martwright.workspace import materialize


def address_rings(payments_df: DataFrame, max_users_per_ip: int = 20) -> DataFrame:
    """Find connected components of users sharing IP addresses, with payment and voucher counts.

    An IP with more than ``max_users_per_ip`` users is treated as a gateway and links no users.
    """
    user_ips_df = materialize(payments_df.select("user_id", "ip_address").distinct())
    components_df = group_by_shared_values(
        user_ips_df, "user_id", "ip_address", max_users_per_ip
    )
    user_counts_df = payments_df.groupBy("user_id").agg(
        count("*").alias("payments"), count_if(used_voucher()).alias("vouchers")
    )
    by_component = components_df.join(user_counts_df, "user_id").groupBy("component")
    return by_component.agg(
        F.min("user_id").alias("ring_id"),
        count("*").alias("user_count"),
        F.sum("payments").alias("payment_count"),
        F.sum("vouchers").alias("voucher_count"),
    ).drop("component")

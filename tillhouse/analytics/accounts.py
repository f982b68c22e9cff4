"""Identity resolution for customer accounts linked directly or transitively by a shared email or phone."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.components import connected_components
from tillhouse.operators.joins import skew_join
from tillhouse.session import pin


def link_accounts(customers: DataFrame) -> DataFrame:
    """Return each account with its ``master_id`` (the smallest id in its connected component) and ``group_size``.

    Emails must contain an ``@`` and phones must contain a digit, so placeholder values do not link accounts.
    """
    accounts = customers.filter(F.col("customer_id").isNotNull())
    components = connected_components(_links(accounts)).toDF("customer_id", "master_id")
    sizes = components.groupBy("master_id").agg((F.count("*") + 1).alias("group_size"))
    linked = skew_join(components, sizes, "master_id").unionByName(
        sizes.withColumn("customer_id", F.col("master_id"))
    )
    defaults = accounts.select(
        "customer_id",
        F.col("customer_id").alias("master_id"),
        F.lit(1).alias("group_size"),
    )
    return (
        defaults.unionByName(linked)
        .groupBy("customer_id")
        .agg(
            F.min("master_id").alias("master_id"),
            F.max("group_size").alias("group_size"),
        )
    )


def _links(accounts: DataFrame) -> DataFrame:
    """Build edges from each account to the smallest account id that shares its email or phone.

    A contact shared by ``n`` accounts produces ``n - 1`` edges rather than all pairs.
    """
    email, phone = F.col("email"), F.col("phone")
    valid_contacts = F.array(
        F.when(email.contains("@"), email), F.when(phone.rlike("[0-9]"), phone)
    )
    contacts = (
        accounts.select("customer_id", F.posexplode(valid_contacts))
        .toDF("high", "kind", "contact")
        .dropna()
    )
    id_ranges = contacts.groupBy("kind", "contact").agg(
        F.min("high").alias("low"), F.max("high").alias("last")
    )
    shared = pin(id_ranges.filter(F.col("low") < F.col("last")).drop("last"))
    return (
        skew_join(contacts, shared, ["kind", "contact"])
        .filter(F.col("high") > F.col("low"))
        .select("high", "low")
    )

"""Identity resolution: group accounts into persons by shared identifiers."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from traitmill.operators.components import connected_components
from traitmill.operators.groups import filter_small_groups
from traitmill.operators.joins import lookup_join
from traitmill.sources.store import publish
from traitmill.sources.scratch import releasing
from traitmill.sources.tables import read_tables

# A device, card or email shared by more accounts than this is public and cannot identify a person.
MAX_ACCOUNTS_PER_IDENTIFIER = 20

IDENTIFIER_KEYS = ["id_type", "id_value"]


@releasing()
def identity_resolution(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the account-to-person mapping, linking accounts transitively by shared identifiers."""
    accounts, links = read_tables(spark, data_dir, "accounts", "identity_links")
    account_ids = (
        accounts.select("account_id").union(links.select("account_id")).distinct()
    )
    return publish(
        resolve_persons(account_ids, get_private_identifiers(links)), out_dir, "persons"
    )


def get_private_identifiers(links: DataFrame) -> DataFrame:
    """Return distinct identifier-account pairs, excluding blank and public identifiers."""
    distinct_links = (
        links.filter(col("id_value") != "")
        .select(*IDENTIFIER_KEYS, "account_id")
        .distinct()
    )
    return filter_small_groups(
        distinct_links, IDENTIFIER_KEYS, "account_id", MAX_ACCOUNTS_PER_IDENTIFIER
    )


def resolve_persons(accounts: DataFrame, identifiers: DataFrame) -> DataFrame:
    """Add `person_id` (the person's lowest account ID) and `person_size` (their account count)."""
    min_account_id = F.min("account_id").over(Window.partitionBy(*IDENTIFIER_KEYS))
    components = connected_components(
        identifiers.select(min_account_id, "account_id").toDF("a", "b")
    )
    persons = components.groupBy("component").agg(
        F.min("node").alias("person_id"), count("*").alias("person_size")
    )
    person_mapping = lookup_join(components, persons, ["component"]).withColumnRenamed(
        "node", "account_id"
    )
    return accounts.join(person_mapping, "account_id", "left").select(
        *accounts.columns,
        coalesce("person_id", "account_id").alias("person_id"),
        coalesce("person_size", lit(1)).alias("person_size"),
    )

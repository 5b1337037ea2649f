"""Build k-anonymous audience reports for sharing with partners."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when, year

from traitmill import DEFAULT_AS_OF
from traitmill.functions.aggregates import total
from traitmill.plans.accounts.standardize import standardize
from traitmill.plans.privacy.consent import get_consenting_accounts
from traitmill.sources.facts import compute_purchase_totals
from traitmill.sources.scratch import materialize, releasing
from traitmill.sources.store import publish
from traitmill.sources.tables import read_tables, union_by_name

CONSENT_PURPOSE = "sharing"

# Grouping attributes, dropped from last to first when small groups are generalized.
QUASI_IDENTIFIERS = ("birth_decade", "gender", "city")
METRICS = ("accounts", "buyers", "spend_cents")


@releasing()
def anonymous_audience_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    as_of: date = DEFAULT_AS_OF,
    min_accounts: int = 10,
) -> DataFrame:
    """Report consenting accounts by age, gender and city, in groups of at least `min_accounts`."""
    tables = read_tables(spark, data_dir, "accounts", "purchases", "consent_log")
    groups = materialize(aggregate_consenting_accounts(*tables, as_of), "sharing-cells")
    return publish(pool_small_groups(groups, min_accounts), out_dir, "shared_audience")


def aggregate_consenting_accounts(
    accounts: DataFrame, purchases: DataFrame, consent_log: DataFrame, as_of: date
) -> DataFrame:
    """Aggregate metrics for accounts that consent to sharing, grouped by all quasi-identifiers."""
    consenting_accounts = accounts.join(
        get_consenting_accounts(consent_log, CONSENT_PURPOSE), "account_id", "left_semi"
    )
    birth_year = year("birth_date")
    return (
        standardize(consenting_accounts, keep=["city"])
        .join(compute_purchase_totals(purchases, before=as_of), "account_id", "left")
        .groupBy((birth_year - birth_year % 10).alias("birth_decade"), "gender", "city")
        .agg(
            count("*").alias("accounts"),
            count("purchases").alias("buyers"),
            total("spend_cents").alias("spend_cents"),
        )
    )


def pool_small_groups(groups: DataFrame, min_accounts: int) -> DataFrame:
    """Generalize groups smaller than `min_accounts` by dropping one quasi-identifier at a time.

    `detail` is the number of quasi-identifiers a group retains; the rest are null. Groups are
    disjoint, which prevents differencing attacks between rows. A final group that is still too
    small is suppressed, as is the spend of any group with too few buyers.
    """
    publishable_dfs = []
    for detail in range(len(QUASI_IDENTIFIERS), -1, -1):
        rollup_df = groups.groupBy(*QUASI_IDENTIFIERS[:detail]).agg(
            *[F.sum(metric).alias(metric) for metric in METRICS]
        )
        meets_min_size = col("accounts") >= min_accounts
        publishable_dfs.append(
            rollup_df.filter(meets_min_size).select(lit(detail).alias("detail"), "*")
        )
        groups = rollup_df.filter(~meets_min_size)
    masked_spend = when(col("buyers") >= min_accounts, col("spend_cents"))
    return union_by_name(*publishable_dfs).withColumn("spend_cents", masked_spend)

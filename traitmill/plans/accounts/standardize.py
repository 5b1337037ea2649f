"""Normalize and validate user-entered registration fields."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    inline,
    length,
    lit,
    lower,
    regexp_replace,
    struct,
    when,
)

from traitmill.functions.text import single_spaced, trim_to_null
from traitmill.functions.times import day_of
from traitmill.session import run_concurrently
from traitmill.sources.store import open_store
from traitmill.sources.tables import read_table

# Validation rules, applied after trimming.
EMAIL_FORMAT = r"\A[^ @]+@[^ @.]*\.[^ @]*\z"
PHONE_LENGTH_RANGE = (8, 15)
YEAR_FIRST_FORMAT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DAY_FIRST_FORMAT = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)


def account_standardize(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a clean account table and quarantine invalid values for later correction.

    Returns `clean_accounts`. `rejected_values` holds each failure's account, field and raw value.
    """
    validated = standardize(read_table(spark, data_dir, "accounts"))
    clean_accounts = validated.withColumn("rejected", col("rejected.field"))
    rejected_values = validated.select("account_id", inline("rejected"))
    store = open_store(spark, out_dir)
    run_concurrently(
        spark,
        lambda: store.replace("clean_accounts", clean_accounts),
        lambda: store.replace("rejected_values", rejected_values),
    )
    store.commit()
    return store.read("clean_accounts")


def standardize(accounts: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Normalize name, email, phone, gender and birth date. Blank or invalid values become null.

    `rejected` lists the `field` and `raw_value` of each validation failure, sorted by field. All
    other columns are dropped except `account_id` and those in `keep`.
    """
    normalizers = {
        "full_name": single_spaced,
        "email": _normalize_email,
        "phone": _normalize_phone,
        "gender": _normalize_gender,
        "birth_date": _parse_birth_date,
    }
    normalized = accounts.select(
        "account_id",
        *keep,
        *[
            normalize(trim_to_null(field)).alias(field)
            for field, normalize in normalizers.items()
        ],
        struct(*normalizers).alias("raw"),
    )
    failures = [
        when(
            col(field).isNull() & trim_to_null(f"raw.{field}").isNotNull(),
            struct(lit(field).alias("field"), col(f"raw.{field}").alias("raw_value")),
        )
        for field in sorted(normalizers)
    ]
    return normalized.withColumn("rejected", array_compact(array(*failures))).drop(
        "raw"
    )


def _normalize_email(text: Column) -> Column:
    return when(text.rlike(EMAIL_FORMAT), lower(text))


def _normalize_phone(text: Column) -> Column:
    digits = regexp_replace(text, "[^0-9]+", "")
    return when(length(digits).between(*PHONE_LENGTH_RANGE), concat(lit("+"), digits))


def _normalize_gender(text: Column) -> Column:
    return (
        when(lower(text).isin("f", "female"), "female")
        .when(lower(text).isin("m", "male"), "male")
        .when(text.isNotNull(), "other")
    )


def _parse_birth_date(text: Column) -> Column:
    iso_text = regexp_replace(text, DAY_FIRST_FORMAT, "$3-$2-$1")
    birth_date = iso_text.try_cast("date")
    is_plausible = (birth_date > lit(PLACEHOLDER_BIRTH_DATE)) & (
        birth_date <= day_of("created_at")
    )
    return when(iso_text.rlike(YEAR_FIRST_FORMAT) & is_plausible, birth_date)

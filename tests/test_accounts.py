"""Tests for account standardization and change merging. All personal data is synthetic."""

from datetime import date

from pyspark.sql.functions import col

from tests.compare import assert_matches_sql
from tests.tables import at, rows_of
from traitmill.plain_sql import load_job_sql
from traitmill.plans.accounts import account_change_merge, account_standardize
from traitmill.plans.accounts.standardize import standardize
from traitmill.sources.store import Store
from traitmill.sources.tables import read_table


def test_rejected_values_are_stored_verbatim(spark, tables, out):
    accounts = [
        {
            "full_name": " Ana  Berg ",
            "email": " ANA@Example.org",
            "birth_date": "29/02/2000",
        },
        {
            "email": " ana@example ",
            "phone": "555-0100",
            "gender": "?",
            "birth_date": "29/02/1999",
        },
        {"email": " ", "phone": "(1) 555 010 0199", "gender": "M", "birth_date": ""},
    ]
    assert rows_of(account_standardize(spark, tables(accounts=accounts), out)) == [
        (1, "Ana Berg", "ana@example.org", None, None, date(2000, 2, 29), []),
        (2, None, None, None, "other", None, ["birth_date", "email", "phone"]),
        (3, None, None, "+15550100199", "male", None, []),
    ]
    assert rows_of(Store(spark, out).read("rejected_values")) == [
        (2, "birth_date", "29/02/1999"),
        (2, "email", " ana@example "),
        (2, "phone", "555-0100"),
    ]


def test_standardize_is_idempotent(spark, messy):
    accounts_df = read_table(spark, messy, "accounts")
    first_pass_df = standardize(accounts_df).drop("rejected")
    input_df = first_pass_df.withColumn("birth_date", col("birth_date").cast("string"))
    second_pass_df = standardize(
        input_df.join(accounts_df.select("account_id", "created_at"), "account_id")
    )
    assert rows_of(second_pass_df.drop("rejected")) == rows_of(first_pass_df)


def test_late_arriving_change_does_not_overwrite_newer_change(spark, tables, out):
    accounts = [{"city": "Start", "tier": "basic"}] * 3
    newer_changes = [
        {
            "account_id": 1,
            "changed_at": "2024-03-01",
            "attr": "city",
            "new_value": "New",
        },
        {"account_id": 2, "changed_at": "2024-03-01", "op": "delete"},
        {
            "account_id": 3,
            "changed_at": "2024-03-01",
            "attr": "city",
            "new_value": "New",
        },
    ]
    late_changes = [
        {
            "account_id": 1,
            "changed_at": "2024-02-01",
            "attr": "city",
            "new_value": "Old",
        },
        {
            "account_id": 2,
            "changed_at": "2024-02-01",
            "attr": "city",
            "new_value": "Old",
        },
        {"account_id": 3, "changed_at": "2024-02-01", "op": "delete"},
    ]
    account_change_merge(spark, tables(account_changes=newer_changes), out, batches=1)
    source_dir = tables(accounts=accounts, account_changes=newer_changes + late_changes)
    assert rows_of(account_change_merge(spark, source_dir, out, batches=1)) == [
        (1, None, None, "New", "basic", at("2024-03-01")),
        (3, None, None, "New", None, at("2024-03-01")),
    ]


def test_interrupted_merge_resumes_after_last_committed_batch(spark, messy, out, crash):
    crash(lambda: account_change_merge(spark, messy, out, batches=4), at_commit=3)
    all_ids_df = (
        read_table(spark, messy, "account_changes").select("change_id").distinct()
    )
    assert 0 < Store(spark, out).read("merged_ids").count() < all_ids_df.count()

    result = account_change_merge(spark, messy, out, batches=2)
    assert_matches_sql(result, load_job_sql(account_change_merge), messy)
    assert rows_of(Store(spark, out).read("merged_ids")) == rows_of(all_ids_df)

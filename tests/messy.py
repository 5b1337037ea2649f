"""Generate random source tables with ties, nulls, duplicates and boundary values.

All names, addresses and payloads are synthetic.
"""

import json
import random
from collections.abc import Callable
from datetime import datetime, timedelta

from traitmill.sources.schemas import get_id_column

KNOWN_ACCOUNT_IDS = [-65537, -1, 0, 65535, 65536, 2**40, *range(1, 45)]
ACCOUNT_IDS = [*KNOWN_ACCOUNT_IDS, 900, 901, *[7] * 25]
PRODUCT_IDS = [*range(1, 15), 2**35, None]

DAYS = [
    "1969-12-31",
    "2023-12-31",
    "2024-01-01",
    "2024-01-03",
    "2024-03-10",
    "2024-04-01",
    "2024-04-02",
    "2024-05-01",
    "2024-06-01",
    "2024-06-24",
    "2024-06-28",
    "2024-06-29",
    "2024-06-30",
    "2024-07-01",
]
TIME_OFFSETS = [
    timedelta(seconds=seconds)
    for seconds in (0, 0, 30, 60, 600, 1800, 9000, 86400, -86400)
]
TIME_JITTERS = [timedelta(microseconds=micros) for micros in (0, 0, 0, 1, -1)]
DELAYS = [timedelta(minutes=minutes) for minutes in (0, 0, 1, 1, -5, 1440, 4320, 10080)]

TAGS = [
    "hobby:chess",
    "hobby:Chess",
    "hobby:chess ",
    "hobby:",
    "hobby:a:b",
    "hobby",
    "",
    "program:é",
    "program:z",
    "occupation:cook",
    "occupation:nurse",
    "contact:mail",
    "household:kids",
    "household:no_kids",
]
MISSPELLED_TAGS = [
    "hobby:ches",
    " Program:É",
    "program:e",
    "contact:amil",
    "contact:phone",
]
CITIES = ["Aarvik", "aarvik", "Østby", "￮", "\U0001f3d9", "unknown", "", " ", None]
NAMES = [
    "Ana Berg",
    " ana  BERG ",
    "Ana Breg",
    "Anna Berg",
    "Ána Bergs",
    "Al",
    "A",
    "\U0001f600l",
    "Ana\tBerg",
    "",
    " ",
    None,
]
EMAILS = [
    "a@example.org",
    " A@Example.org ",
    "b@example",
    "@example.org",
    "a@b@example.org",
    "a@.",
    "a b@example.org",
    "plain",
    "",
    None,
    *["none@example.org"] * 10,
]
BIRTH_DATES = [
    "1990-02-28",
    "1990-02-28",
    "1990-02-28",
    "28/02/1990",
    " 2000-02-29 ",
    "1900-01-01",
    "31/04/1990",
    "1990-2-28",
    "2024-01-01",
    "2030-01-01",
    "",
    None,
]
ADDRESSES = [
    "10.0.0.0",
    "10.0.0.255",
    "010.000.001.000",
    "10.0.255.255",
    "10.1.0.0",
    "10.2.3.4",
    "0.0.0.0",
    "255.255.255.255",
    "10.0.0.256",
    "10.0.0",
    "10.0.0.1\n",
    "::1",
    "",
    None,
]
SEARCHES = [
    "red shoes",
    "Red, RED red!",
    "café CAFE",
    "東京 タワー",
    "x_1-٣²",
    "shoes " * 300 + "last",
    "a b c d e f g",
    "?!",
    "",
    None,
]
TRACKER_TIMES = [
    "2024-03-10T02:30:00Z",
    "2024-01-01T00:30:00.5+02:00",
    "2024-02-29T23:59:59.999999-03:30",
    "2024-05-05T10:00:00Z",
    "2023-02-29T10:00:00Z",
    "2024-01-01 10:00:00Z",
    "2024-01-01T10:00:00",
]


def generate_messy_rows(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every table, sampling each column from a list of values or a callable."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_timestamp() -> datetime:
        return (
            datetime.fromisoformat(choice(DAYS))
            + choice(TIME_OFFSETS)
            + choice(TIME_OFFSETS)
            + choice(TIME_JITTERS)
        )

    def random_tags() -> list | None:
        return choice(
            [None, [], rng.choices([*TAGS, None, "unheard"], k=choice([1, 2, 3]))]
        )

    def random_payload() -> str | None:
        fields = {
            "event_id": choice([*range(20), -(2**63), 2**63, "7", 7.0, None]),
            "ts": choice(TRACKER_TIMES),
            "type": choice(["view", " View\n", "", 3]),
            "account_id": choice([1, 2, None, "1"]),
            "extra": {"ts": [1, {}]},
        }
        text = json.dumps(dict(rng.sample(list(fields.items()), choice([4, 5, 5]))))
        return choice(
            [text] * 12 + [text[:-1], f" {text}\n", f"{text}x", f"[{text}]", "", None]
        )

    def generate_rows(n_rows: int, **columns: list | Callable) -> list[dict]:
        return [
            {
                name: spec() if callable(spec) else choice(spec)
                for name, spec in columns.items()
            }
            for _ in range(n_rows)
        ]

    base_tables = {
        "accounts": generate_rows(
            len(KNOWN_ACCOUNT_IDS),
            account_id=iter(KNOWN_ACCOUNT_IDS).__next__,
            created_at=random_timestamp,
            full_name=NAMES,
            email=EMAILS,
            phone=[
                "+1 (555) 010-0199",
                "5550100",
                "55501001",
                "1" * 16,
                "٠١٢٣٤٥٦٧٨",
                " ",
                None,
            ],
            gender=["F", " male ", "Female", "m", "x", "", None],
            birth_date=BIRTH_DATES,
            city=CITIES + ["Aarvik"] * 12,
            tier=["basic", "gold", None],
            channel=["ads", "unknown", None],
            bio=['line\nbreak "quoted" \\ \U0001f600   \r\x00', "", "null", None],
        ),
        "tracker_lines": generate_rows(
            200, received_at=random_timestamp, payload=random_payload
        ),
        "products": generate_rows(
            12, brand=["A", "a", "Ö", "", None], category=["a/b", "A/b", "c", "", None]
        ),
        "ip_blocks": generate_rows(
            14,
            first_ip=[10 * 2**24 + offset for offset in (0, 255, 256, 65535, 65536)]
            + [-5],
            last_ip=[10 * 2**24 + offset for offset in (0, 255, 256, 65536, 2**20)]
            + [2**33],
            city=CITIES,
        ),
        "tag_rules": generate_rows(
            40,
            tag=TAGS,
            metric=["events", "active_days", "purchases", "spend_cents", "Events"],
            window_days=[-1, 0, 1, 2, 7, 30, 90, 2**31 - 1],
            min_value=[None, None, -100, 0, 1, 3, 500],
            max_value=[None, None, 0, 1, 3, 2000],
        ),
        "segment_rules": generate_rows(
            16, all_tags=random_tags, any_tags=random_tags, no_tags=random_tags
        ),
    }
    log_tables = {
        "account_changes": generate_rows(
            400,
            account_id=ACCOUNT_IDS,
            changed_at=random_timestamp,
            op=["set"] * 8 + ["delete", "SET"],
            attr=["email", "phone", "city", "city", "tier", "locale", None],
            new_value=["Aarvik", "gold", "", None],
        ),
        "activity_log": generate_rows(
            2500,
            occurred_at=random_timestamp,
            account_id=ACCOUNT_IDS + [None] * 15,
            device_id=[f"d{i}" for i in range(60)] + ["kiosk", "", None] * 10,
            event_type=[
                "view",
                "view",
                "search",
                "cart",
                "checkout",
                "favorite",
                "Cart",
                "",
            ],
            product_id=PRODUCT_IDS,
            search_text=SEARCHES,
            dwell_ms=[-5, 0, 1200, 2**31 - 1, None],
            context=lambda: choice(
                [None] + [{"platform": choice(CITIES), "ip": choice(ADDRESSES)}] * 5
            ),
        ),
        "identity_links": generate_rows(
            220,
            account_id=ACCOUNT_IDS,
            id_type=["device", "device", "device", "card"],
            id_value=[f"d{i}" for i in range(90)] + ["kiosk"] * 110 + ["", None] * 10,
            seen_at=random_timestamp,
        ),
        "purchases": generate_rows(
            700,
            account_id=ACCOUNT_IDS + [None] * 5,
            ordered_at=random_timestamp,
            product_id=PRODUCT_IDS,
            amount_cents=[-500, -1, 0, 1, 499, 500, 500, 1999, 10**12],
            discount_cents=[None, 0, -1, 50],
            payment=["card", "Card", "wallet", None],
            status=["paid", "paid", "paid", "refunded", "pending", "Paid"],
        ),
        "tag_grants": generate_rows(
            700,
            account_id=ACCOUNT_IDS,
            tag=TAGS,
            confidence=[None, 0, 50, 100],
            valid_from=random_timestamp,
        ),
        "consent_log": generate_rows(
            300,
            account_id=KNOWN_ACCOUNT_IDS + [900],
            purpose=["marketing", "marketing", "sharing", "", None],
            decision=["grant"] * 30 + ["withdraw"] * 12 + ["Grant", "erase"],
            decided_at=[
                datetime(2024, 1, 1),
                datetime(2024, 2, 1),
                datetime(2025, 1, 1),
            ],
        ),
    }
    for grant, typo in zip(log_tables["tag_grants"], MISSPELLED_TAGS):
        grant["tag"] = typo
    for event in log_tables["activity_log"]:
        event["received_at"] = (
            event["occurred_at"] + choice(DELAYS) + choice(TIME_JITTERS)
        )
    for grant in log_tables["tag_grants"]:
        early_expiry = grant["valid_from"] + choice(TIME_OFFSETS)
        grant["valid_to"] = choice(
            [None, random_timestamp()]
            + [early_expiry] * (30 if grant["account_id"] == 7 else 1)
        )

    def simulate_at_least_once_delivery(table: str, rows: list[dict]) -> list[dict]:
        for row_id, row in enumerate(rows):
            row[get_id_column(table)] = row_id
        rows += rng.choices(rows, k=len(rows) // 8)
        rng.shuffle(rows)
        return rows

    tables = base_tables | {
        table: simulate_at_least_once_delivery(table, rows)
        for table, rows in log_tables.items()
    }
    requests = generate_rows(
        25, account_id=ACCOUNT_IDS + [None] * 5, requested_at=random_timestamp
    )
    sends = generate_rows(
        900,
        campaign=["spring", "Spring", ""],
        segment_id=[1] * 30 + [2] * 10 + [3],
        account_id=ACCOUNT_IDS,
        sent_at=random_timestamp,
        arm=["contacted"] * 6 + ["held_out", "Contacted"],
    )
    for table, rows in (("access_requests", requests), ("campaign_sends", sends)):
        tables[table] = simulate_at_least_once_delivery(table, rows)
    return tables

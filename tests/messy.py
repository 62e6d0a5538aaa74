"""Random synthetic source tables for tests, with low-cardinality values to force key collisions and ties."""

import hashlib
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from labeltrail.vocabulary import SCOPE_COLUMNS, TRANSACTION_TYPES

# Reporting period boundaries, plus a timestamp in the Europe/London DST gap.
ANCHOR_TIMES = [
    datetime(2025, 1, 1),
    datetime(2025, 11, 1),
    datetime(2026, 3, 29, 1, 30),
    datetime(2026, 5, 3),
    datetime(2026, 8, 1),
    datetime(2026, 9, 1),
    datetime(2026, 10, 1),
]
TIME_OFFSETS = [
    timedelta(0),
    timedelta(0),
    timedelta(microseconds=-1),
    timedelta(microseconds=1),
    timedelta(minutes=30),
    timedelta(hours=1),
    timedelta(days=1),
    timedelta(days=7),
    timedelta(days=-90),
]
LABELS = ["TAX.EVASION"] * 3 + [
    "TAX.PAYROLL",
    "GOODS.FAKE.X",
    "FRAUD.SCAM",
    "fraud.scam",
    "OTHER",
    ".É",
    "",
    None,
]
ID_FORMATS = ["{}"] * 12 + [
    "00{}",
    " {} ",
    "+{}",
    "{}.0",
    "{}.5",
    "{}e0",
    "tx-{}",
    "",
    "{}" + "9" * 20,
]
PROFILES = 14
TRANSACTIONS = 90
MOVEMENTS = 160
CASES = 30

# The open-ended interval sentinel, timestamps after it, and Julian/Gregorian calendar and Unix epoch edge cases.
EXTREME_TIMES = [
    datetime(1, 1, 2),
    datetime(1582, 10, 10),
    datetime(1969, 12, 31, 23, 59, 59, 999_999),
    datetime(9999, 1, 1),
    datetime(9999, 6, 1),
]
EXTREME_VALUES = {
    datetime: EXTREME_TIMES,
    date: [time.date() for time in EXTREME_TIMES],
    Decimal: [Decimal("9999999999999999.99"), Decimal("-9999999999999999.99")],
    int: [-(2**63), -1, 0, 2**63 - 1],
    str: ["a|b", "x\0y", "\U0001f6a9", "\ufffd", "-0.4", str(-(2**63)), str(2**63 - 1)],
}


class RandomSampler(random.Random):
    """Seeded random generator with helpers for sampling column values, nulls and duplicate rows."""

    def maybe(self, value: object, null_probability: float = 0.06) -> object:
        return None if self.random() < null_probability else value

    def pick(self, *values: object) -> object:
        return self.maybe(self.choice(values))

    def mostly(self, common_value: object, *rare_values: object) -> object:
        return (
            common_value if self.random() < 0.88 else self.choice([*rare_values, None])
        )

    def number(self, upper_bound: int) -> int | None:
        return self.maybe(self.randrange(upper_bound))

    def time(self) -> datetime:
        return self.choice(ANCHOR_TIMES) + self.choice(TIME_OFFSETS)

    def amount(self) -> Decimal | None:
        return self.maybe(
            Decimal(
                self.choice(
                    [0, -1999, 10**15, *[self.randrange(10**6) for _ in range(20)]]
                )
            )
            / 100
        )

    def with_copies(self, rows: list[dict]) -> list[dict]:
        rows = rows + self.choices(rows, k=len(rows) // 25)
        self.shuffle(rows)
        return rows


def _generate_scope(rng: RandomSampler) -> dict:
    return {
        "owner_entity_id": rng.maybe(
            str(min(rng.randrange(PROFILES), rng.randrange(PROFILES))), 0.02
        ),
        "owner_entity_type": rng.mostly("PROFILE", "PROFILE", "BUSINESS"),
        "entity_id": rng.maybe(
            rng.choice(ID_FORMATS).format(rng.randrange(TRANSACTIONS)), 0.02
        ),
        "entity_type": rng.choice([*TRANSACTION_TYPES * 6, "ACCOUNT", None]),
        "team": rng.mostly("AML", "FRAUD_OPS", "FRAUD_OPS", "aml"),
    }


def _is_sampled(scope: dict) -> bool:
    return (
        int(
            hashlib.md5("|".join(map(str, scope.values())).encode()).hexdigest()[:8], 16
        )
        % 64
        == 0
    )


def _generate_history(rng: RandomSampler, scope: dict) -> list[dict]:
    random_ops = "".join(rng.choices("IIUUD?x", k=rng.choice([1, 2, 3, 6, 12])))
    op_codes = rng.choice(
        [
            "I",
            "I",
            "IU",
            "IUUD",
            "IDIU",
            "II",
            "IIDID",
            "IIU",
            "UUDU",
            "?IxU",
            "IDD",
            random_ops,
            random_ops,
        ]
    )
    events, label = [], rng.choice(LABELS)
    for op_code, event_time in zip(
        op_codes, sorted(rng.time() for _ in op_codes), strict=True
    ):
        label = (
            label
            if rng.random() < (0.8 if op_code == "D" else 0.2)
            else rng.choice(LABELS)
        )
        event = {
            "label": label,
            "event_type": {
                "I": "INSERT",
                "U": "UPDATE",
                "D": "DELETE",
                "x": "insert",
            }.get(op_code),
            "actor": rng.pick("ana", "Ana", "rule"),
            "actor_type": rng.mostly("EMPLOYEE", "SERVICE"),
            "created_at": rng.maybe(event_time, 0.02),
            "_sdc_batched_at": event_time
            + timedelta(hours=rng.choice([0, 0, 1, 24, 25, 2000])),
        }
        events.append(scope | event)
    return events


def _generate_unlogged_labels(labels: list[dict]) -> list[dict]:
    """Generate extra labels that may predate their scope's change log or belong to a scope with no logged events."""
    rng = RandomSampler(len(labels))
    return [
        label
        | {"id": -2 - i, "entity_id": rng.choice([label["entity_id"], f"old-{i % 2}"])}
        | {
            column: rng.maybe(rng.time(), 0.3)
            for column in ("created_at", "updated_at", "_sdc_deleted_at")
        }
        for i, label in enumerate(rng.choices(labels, k=200))
    ]


def _generate_label_tables(rng: RandomSampler) -> dict[str, list[dict]]:
    candidate_scopes = [_generate_scope(rng) for _ in range(12_000)]
    change_log = [
        event
        for scope in [*candidate_scopes[:650], *filter(_is_sampled, candidate_scopes)]
        for event in _generate_history(rng, scope)
    ]
    for i, event in enumerate(change_log):
        event["id"] = i if rng.random() < 0.9 else -i - 1
    labels = [
        {column: event[column] for column in (*SCOPE_COLUMNS, "label", "created_at")}
        | {
            "id": i,
            "updated_at": rng.maybe(rng.time(), 0.7),
            "_sdc_deleted_at": rng.maybe(rng.time(), 0.85),
        }
        for i, event in enumerate(rng.choices(change_log, k=len(change_log)))
    ]
    case_bridge = [
        {
            "id": i,
            "label_id": rng.mostly(label["id"], -1),
            "dd_case_id": rng.number(6),
            "created_at": rng.pick(label["created_at"], rng.time()),
            "_sdc_extracted_at": rng.pick(*ANCHOR_TIMES[:2]),
            "_sdc_deleted_at": rng.maybe(rng.time(), 0.85),
        }
        for i, label in enumerate(rng.choices(labels, k=2 * len(labels)))
    ]
    return {
        "change_log": rng.with_copies(change_log),
        "current_labels": labels + _generate_unlogged_labels(labels),
        "case_bridge": case_bridge,
    }


def _generate_payment_tables(rng: RandomSampler) -> dict[str, list[dict]]:
    action_steps = [
        {
            "action_id": rng.number(MOVEMENTS + 10),
            "request_id": rng.maybe(rng.number(TRANSACTIONS), 0.5),
            "plastic_transaction_id": rng.number(TRANSACTIONS),
            "balance_transaction_id": rng.number(TRANSACTIONS),
            "balance_step_type": rng.pick(
                "WITHDRAWAL", "WITHDRAWAL", "DEPOSIT", "FEE", "withdrawal"
            ),
            "not_duplicate": rng.mostly(1, 0),
        }
        for _ in range(350)
    ]
    movements = [
        {
            "money_movement_id": rng.number(MOVEMENTS),
            "profile_id": rng.number(PROFILES),
            "action_completed_at_timestamp": rng.maybe(rng.time()),
            "action_amount_gbp": rng.amount(),
            "product_type": rng.pick("CARD", "SEND"),
            "action_type": rng.pick("PAYOUT"),
            "source_currency": rng.pick("GBP"),
            "target_currency": rng.pick("GBP", "EUR", ""),
            "is_duplicate_money_movement": rng.mostly(False, True),
            "is_successful_money_movement": rng.mostly(True, False),
            "aggregation_type": rng.mostly(
                rng.choice(["same_ccy", "cross_ccy"]), "fee"
            ),
        }
        for _ in range(280)
    ]
    incumbent_metric = [
        row
        | {
            "included_in_90d_sar_vol_kri": rng.mostly(True, False),
            "subject_alert_type_enhanced": rng.pick("A", ""),
        }
        for row in rng.choices(movements, k=200)
    ]
    direct_debits = [
        {"id": i, "balance_transaction_id": rng.number(TRANSACTIONS + 5)}
        for i in range(80)
    ]
    return {
        "action_steps": rng.with_copies(action_steps),
        "direct_debits": direct_debits,
        "movements": rng.with_copies(movements),
        "incumbent_metric": incumbent_metric,
    }


def _generate_case_tables(rng: RandomSampler) -> dict[str, list[dict]]:
    case_subjects = [
        {
            "profile_id": rng.maybe(profile_id),
            "case_id_inv": rng.maybe((2 * profile_id + rng.randrange(4)) % CASES),
            "case_id_reporting": rng.number(3),
            "is_externally_reported": rng.pick(profile_id % 4 == 0, False),
            "subject_alert_type_enhanced": rng.pick("SPIKE", "referral", "", None),
            "subject_alert_type_grouped": rng.pick("MONITORING", "REFERRAL"),
            "is_primary_alerted_profile": rng.pick(True, False),
            "investigation_case_creation_date": rng.pick(
                *[anchor.date() for anchor in ANCHOR_TIMES[1:3]]
            ),
            "reporting_case_resolution_date": rng.maybe(rng.time().date(), 0.2),
            "external_report_date": rng.maybe(rng.time().date(), 0.2),
        }
        for profile_id in rng.choices(range(PROFILES - 1), k=90)
    ]
    case_base = [
        {
            "case_id_inv": rng.number(CASES),
            "case_resolution_timestamp": rng.maybe(rng.time(), 0.3),
        }
        for _ in range(40)
    ]
    return {
        "case_subjects": rng.with_copies(case_subjects),
        "case_base": rng.with_copies(case_base),
    }


def generate_messy_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate all nine source tables, satisfying only the few constraints that the real sources guarantee."""
    rng = RandomSampler(seed)
    return (
        _generate_label_tables(rng)
        | _generate_payment_tables(rng)
        | _generate_case_tables(rng)
    )


def generate_extreme_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate messy tables with about 5% of values set to boundary values. Duplicate rows stay identical."""
    rng = RandomSampler(seed)
    tables = generate_messy_tables(seed)
    for row in {id(row): row for rows in tables.values() for row in rows}.values():
        for column, value in row.items():
            if (
                column not in ("id", "not_duplicate")
                and type(value) in EXTREME_VALUES
                and rng.random() < 0.05
            ):
                row[column] = rng.choice(EXTREME_VALUES[type(value)])
    return tables

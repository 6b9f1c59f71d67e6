"""Generate small random tables with a high density of edge cases.

Values are drawn from short lists of nulls, ties, thresholds and extremes, so collisions are common.
All data is synthetic, including the deliberately malformed JSON.
"""

import random
from datetime import date

from tests.support import rows
from tests.support.rows import at

MAX_MONEY = "9999999999999999.99"
CURRENCIES = ["KZT", "KZT", "KZT", "USD", "EUR", "RUB"]
DEPARTMENT_NAMES = [
    "IT",
    "IT",
    "Sales",
    "HR",
    "it",
    " IT",
    "Senior",
    "Junior",
    "Management",
    None,
]
NAMES = ["Sam", "Jo", "Emp7", " Sam", "sam", "Әлия", "𠀋n", "", None]
DATES = [
    date(2020, 1, 1),
    date(2020, 2, 29),
    date(2019, 6, 30),
    date(2020, 12, 31),
    None,
]
DATES += [date(2021, 7, 1), date(2022, 12, 31), date(2023, 1, 1), date(2026, 6, 29)]
MALFORMED_JSON = [
    None,
    "",
    "[]",
    "7",
    "null",
    '{"status": ',
    '{"iin": "1"} x',
    '{"a":1}]',
    "{'a':1}",
]

MONEY_TEXTS = ["12.5", "0", "-3", "1.005", "2e3", "500000"] * 3 + [
    "null",
    '"12"',
    "1e17",
    "true",
]
TIME_TEXTS = ['"2024-06-30T08:15:00Z"'] * 6 + [
    "null",
    '"2024-02-30T00:00:00Z"',
    '"2024-06-30"',
    "5",
]
JSON_CHOICES = {
    "bank_customers": {
        "iin": [
            *[f'"n{n}"' for n in range(25)],
            '"iin-c1"',
            '"1234567890123"',
            "12",
            "null",
        ],
        "full_name": ['"Ann"', '"A \\"B\\""', '"\\u0410"', '""', "null"],
        "email": ['"a@example.test"', "null", '"null"'],
        "status": [
            '"active"',
            '"blocked"',
            '"blo\\u0063ked"',
            '"under review"',
            "null",
        ],
        "daily_limit_kzt": MONEY_TEXTS,
    },
    "bank_accounts": {
        "customer_id": ['"c0"', '"c1"', '"c2"', '"new1"', '"nobody"', "null"],
        "account_number": [*[f'"N{n}"' for n in range(25)], '"A1"', "null"],
        "currency": ['"USD"', '"KZT"'] * 4 + ['"usd"', '"TENGE"', "null"],
        "balance": MONEY_TEXTS,
        "is_active": ["true", "false"] * 4 + ['"true"', "1", "null"],
    },
    "bank_transactions": {
        "from_account_id": ['"a0"', '"a1"', "null"] * 3 + ['"nowhere"'],
        "amount": MONEY_TEXTS,
        "currency": ['"KZT"'] * 8 + ['"TENGE"', "null"],
        "type": ['"deposit"', '"salary"'] * 4 + ['"gift"'],
        "status": ['"completed"', '"failed"'] * 4 + ['"Completed"', "null"],
        "completed_at": TIME_TEXTS,
    },
    "exchange_rates": {
        "from_currency": ['"CNY"'],
        "to_currency": ['"KZT"'],
        "rate": ["1.123456785", "60", "0", "1e10", '"n/a"'],
        "valid_from": TIME_TEXTS,
    },
    "employees": {
        "first_name": ['"Sam"', '"Jo"', '"New"', '"New"', f'"{"x" * 51}"', "null"],
        "last_name": ['"Sam"', '"Jo"', f'"{"𠀋" * 50}"', "null"],
        "department": ['"IT"', "null"],
        "dept_id": ["101"] * 6 + ["102", "null", "101.0", '"101"'],
        "salary": [*MONEY_TEXTS, "99999999.99", "99999999.995"],
        "hire_date": ['"2024-02-29"'] * 6 + ['"2023-02-29"', '"2024-2-9"', "null"],
        "manager_id": ["1", "2", "-5", "null"] * 2 + ["1.5", "9223372036854775808"],
        "email": ['"e@example.test"', "null", "7"],
    },
}


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    return (
        _generate_bank_tables(rng)
        | _generate_payment_feeds(rng)
        | _generate_workforce_tables(rng)
        | _generate_shop_tables(rng)
        | _generate_logs(rng)
    )


def _generate_bank_tables(rng: random.Random) -> dict:
    choice = rng.choice
    customers = [
        rows.customer(
            f"c{n}",
            None if n < 2 else choice([None, 0, 3_000, 150_000, MAX_MONEY]),
            status="active" if n < 6 else choice(["active", "blocked", "Active"]),
            email=choice(
                ["a@example.test", "A@Example.TEST", " a@example.test", "", None]
            ),
        )
        for n in range(12)
    ]
    balances = [0, 50, "100.01", 700, "-0.03", -40, "9999999999999950"]
    accounts = [
        rows.account(
            f"A{n}",
            f"c{n % 8 if n % 3 else 0}",
            choice(balances),
            choice(CURRENCIES),
            is_active=n != 7,
        )
        for n in range(20)
    ]
    quotes = {
        "USD KZT": "470.5",
        "EUR KZT": "510",
        "RUB KZT": "5.5",
        "KZT USD": "0.005",
    }
    quotes |= {
        "KZT RUB": "0.5",
        "USD EUR": "0.925",
        "EUR USD": "1.087",
        "USD RUB": "85.5",
    }
    rates = [rows.rate(*pair.split(), value) for pair, value in quotes.items()]
    start_times = [at(days=-40), at(days=-2), at(days=-1), at(), at(days=3)]
    end_times = [None, at(days=-2), at(), at(hours=12, seconds=-1), at(days=9)]
    rates += [
        rows.rate(
            choice(["USD", "GBP"]),
            "KZT",
            f"{n}.5",
            valid_from=choice(start_times),
            valid_to=choice(end_times),
        )
        for n in range(1, 16)
    ]
    timestamps = [
        at(seconds=n) for n in (0, 0, 0, 20, 40, 59.999999, 60, 599, 601, -1, 86_400)
    ]
    timestamps += [
        at(hours=-12),
        at(hours=-12, seconds=-1),
        at(days=-2),
        at(days=-35),
        None,
    ]
    account_ids = ["a0"] * 7 + [f"a{n}" for n in range(1, 7)] + [None]
    amounts = [0, 1, 1, 1, "5.01", 100, -100, None] * 5 + [
        5_000_000,
        "5000000.01",
        600_000,
    ]
    transactions = [
        rows.transaction(
            f"t{n}",
            choice(account_ids),
            choice(account_ids),
            choice(amounts),
            currency=choice([*CURRENCIES, "GBP"]),
            type=choice(["transfer", "transfer", "deposit", "salary"]),
            status=choice(["completed"] * 4 + ["pending", "failed", "reversed"]),
            created_at=choice(timestamps),
            completed_at=choice(timestamps),
        )
        for n in range(400)
    ]
    transactions += [
        rows.transaction(f"huge{n}", payer, payee, MAX_MONEY, created_at=at(hours=-n))
        for n, (payer, payee) in enumerate([("a9", "a12"), ("a12", "a9")] * 2)
    ]
    return {
        "bank_customers": customers,
        "bank_accounts": accounts,
        "exchange_rates": rates,
        "bank_transactions": transactions,
    }


def _generate_payment_feeds(rng: random.Random) -> dict:
    choice = rng.choice
    account_numbers = ["A0"] * 10 + [f"A{n}" for n in range(20)] + ["a1", None]
    amounts = ["0.01", 1, 5, "12.35", 30, 50, 60, 100] * 3 + [0, -1, None, MAX_MONEY]
    requests = [
        rows.request(
            3 * n,
            choice(account_numbers),
            choice(account_numbers),
            choice(amounts),
            choice([*CURRENCIES * 4, None]),
        )
        for n in range(400)
    ]

    def generate_payment_json() -> str:
        iin = choice([f'"iin-c{n}"' for n in range(13)] + ["null"])
        amount = choice(
            ["0.01", "1", "5", "12.345", "30", "0"] * 9 + ["null", "-60", '"5"', "1e20"]
        )
        return choice(
            [f'{{"iin": {iin}, "amount": {amount}}}'] * 40
            + [f'{{"iin": {iin}}}', "null"]
        )

    def generate_batch_json() -> str | None:
        json_array = (
            "["
            + ", ".join(generate_payment_json() for _ in range(rng.randrange(6)))
            + "]"
        )
        return choice(
            [json_array] * 25 + [None, json_array[:-1], json_array + "]", "{}"]
        )

    batches = [
        rows.payroll_batch(2 * n, choice(account_numbers), generate_batch_json())
        for n in range(150)
    ]
    return {
        "transfer_requests": _shuffle_with_duplicates(rng, requests),
        "payroll_batches": _shuffle_with_duplicates(rng, batches),
    }


def _generate_workforce_tables(rng: random.Random) -> dict:
    choice = rng.choice
    dept_ids = [101, 101, 101, 102, 103, 104, 105, 106, 999, None]
    salaries = [
        None,
        0,
        -1,
        "45454.55",
        50_000,
        52_000,
        55_000,
        60_000,
        65_000,
        "65000.01",
    ]
    salaries += [70_000, "72727.28", "100000.02", "99999999.99"]
    employees = [
        rows.employee(
            n,
            choice(DEPARTMENT_NAMES),
            choice(salaries),
            first_name=choice(NAMES),
            last_name=choice(NAMES),
            dept_id=choice(dept_ids),
            hire_date=choice(DATES),
            status=choice(["Active", "Inactive", "inactive", "Terminated", None]),
            manager_id=choice(
                [n - 1] * 6 + [1, 1, n, n + 2, rng.randrange(150), 999, None]
            ),
            email=choice(
                [f"e{n}@example.test", "e@example.test", "E@example.test", "", None]
            ),
            phone=choice([str(n), "1", None]),
            age=choice([17, 18, 40, 65, 66, None]),
        )
        for n in range(1, 150)
    ]
    departments = [
        rows.department(
            101 + n,
            name,
            location=choice(["Building A", "building a", None]),
            budget=choice([100_000, 100_001, None]),
        )
        for n, name in enumerate([*DEPARTMENT_NAMES, "Empty", None])
    ]
    budgets = [
        None,
        "-0.5",
        50_000,
        75_000,
        "75000.01",
        100_000,
        150_000,
        "9999999999.99",
    ]
    projects = [
        rows.project(
            n,
            choice(dept_ids),
            choice(budgets),
            project_name=choice(["Alpha", "alpha", "100%s", "Zeta", None]),
            end_date=choice(DATES),
            status=choice(["Active", "active", None]),
        )
        for n in range(40)
    ]
    assignments = [
        rows.project_assignment(
            n,
            choice([None, 1, 1, rng.randrange(1, 100)]),
            choice([None, 0, 0, rng.randrange(25)]),
            choice([None, "0.5", 75, "9999.9"]),
            assignment_date=choice(DATES),
        )
        for n in range(200)
    ]
    return {
        "employees": employees,
        "departments": departments,
        "projects": projects,
        "assignments": assignments,
    }


def _generate_shop_tables(rng: random.Random) -> dict:
    def weighted_choice(value, *edge_cases):
        return rng.choice([value] * 10 + [None, *edge_cases])

    return {
        "customer": [
            {"c_custkey": n, "c_name": weighted_choice("Buyer")} for n in range(20)
        ],
        "part": [
            {
                "p_partkey": n,
                "p_name": weighted_choice("Bolt"),
                "p_retailprice": weighted_choice(2.0, 0.0),
            }
            for n in range(20)
        ],
        "orders": [
            {
                "o_orderkey": n,
                "o_custkey": weighted_choice(n % 22),
                "o_orderstatus": weighted_choice("O", "o"),
                "o_totalprice": weighted_choice(5.0),
            }
            for n in range(50)
        ],
        "lineitem": [
            {
                "l_orderkey": rng.randrange(53),
                "l_partkey": weighted_choice(rng.randrange(21)),
                "l_linenumber": weighted_choice(rng.randrange(6)),
                "l_quantity": weighted_choice(1.0, -1.0),
                "l_extendedprice": weighted_choice(2.0),
            }
            for _ in range(200)
        ],
    }


def _generate_logs(rng: random.Random) -> dict:
    choice = rng.choice
    id_prefixes = dict(zip(JSON_CHOICES, ["c", "a", "t", "r", ""]))

    def generate_payload(table: str, field_probability: float) -> str | None:
        fields = [
            f'"{key}": {choice(literals)}'
            for key, literals in JSON_CHOICES[table].items()
            if rng.random() < field_probability
        ]
        fields += choice([[], [], ['"context": {"status": "blocked"}']])
        return (
            choice(MALFORMED_JSON)
            if rng.random() < 0.08
            else "{" + ", ".join(fields) + "}"
        )

    def generate_change(seq: int) -> dict:
        table = choice(list(id_prefixes))
        action = choice(["INSERT", "INSERT", "UPDATE", "UPDATE", "DELETE"])
        existing_id = f"{id_prefixes[table]}{choice([1, rng.randrange(12)])}"
        new_id = f"new{rng.randrange(40 if action == 'INSERT' else 6)}"
        record_id = choice(
            [
                existing_id,
                existing_id,
                new_id,
                new_id,
                new_id if action == "INSERT" else existing_id,
            ]
            * 3
            + ["01", None]
        )
        payload = (
            None
            if action == "DELETE"
            else generate_payload(table, 0.9 if action == "INSERT" else 0.35)
        )
        return rows.change(
            seq, table, action, record_id, payload, statement_id=seq // 12
        )

    principals = [f"role{n}" for n in range(14)] + ["ROLE1"]
    grants = [
        {
            "seq": seq,
            "action": choice(["GRANT", "GRANT", "REVOKE"]),
            "grantee": choice(principals),
            "role_name": choice([None, None, choice(principals)]),
            "object_name": choice(["pay", "staff", "Pay", None]),
            "privilege": choice(["SELECT", "UPDATE", "ALL", None]),
        }
        for seq in range(90)
    ]
    return {
        "row_changes": _shuffle_with_duplicates(
            rng, [generate_change(seq) for seq in range(900)]
        ),
        "grant_log": _shuffle_with_duplicates(rng, grants),
    }


def _shuffle_with_duplicates(rng: random.Random, feed: list[dict]) -> list[dict]:
    """Return the feed in random order, with 10% of its rows duplicated."""
    shuffled = feed + rng.sample(feed, len(feed) // 10)
    rng.shuffle(shuffled)
    return shuffled

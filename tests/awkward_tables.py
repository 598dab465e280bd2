"""Small edge-case input tables with nulls, ties, duplicates, cycles, boundary values and adversarial strings.

All names, addresses and injection payloads are synthetic. Values are sampled from short lists to make
collisions frequent, and about a third of the rows share a single hot key.
"""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal

TEXTS = [
    None,
    "",
    " ",
    "plain",
    "Plain",
    " padded ",
    'say "hi", twice ""',
    "back\\slash\\",
    "two\nlines\r\nand\rmore\n",
    "tab\tbell\x07unit\x1f",
    "#hash",
    "null",
    "Şirket ﬁ",
    "\U0001f600 emoji",
    "Super MARKET",
    "marKet",
    "write to\nann@example.org please",
    "a" * 3000 + "@",
]
EMAILS = [
    None,
    "",
    "ann@example.org",
    "ann@example\norg",
    "BO@EXAMPLE.COM",
    " çe@example.org ",
    "no-at",
    "a@b.c",
]
COUNTRY_VALUES = [
    None,
    "",
    "USA",
    "USA",
    "UK",
    "usa",
    "USA ",
    "US",
    "GB",
    "Germany",
    "United States",
]
REGION_VALUES = [
    None,
    None,
    "",
    " ",
    "Unknown",
    "unknown",
    "North",
    "North",
    "South",
    "Ｚ",
    "\U0001f5fa",
]
LIMIT_STRINGS = [
    None,
    "",
    "5",
    " -0.005 ",
    "999999999.995",
    "1234567890",
    "12,50",
    "1e4",
    "+5",
    "5.",
    "5\n",
    "0." + "4" * 60,
]
ARGUMENT_STRINGS = [
    *[
        "1",
        " 7 ",
        "+148",
        "-3",
        "0" * 40 + "7",
        str(2**63 - 1),
        str(2**63),
        str(-(2**63)),
    ],
    *["", " ", "7\n", "\t7", "7.0", "٤٢", "+", "7 OR 1=1", "7'; DROP TABLE x --"],
]
PRICES = [
    None,
    *map(
        Decimal,
        ["0.25", "-0.25", "0.00", "50.00", "4999.99", "2500.00", "1250.00", "19.99"],
    ),
]
DISCOUNTS = [
    None,
    *map(Decimal, ["0.00", "0.00", "0.50", "0.10", "1.00", "1.01", "-0.05", "99.99"]),
]
AMOUNTS = list(map(Decimal, ["0.00", "0.50", "-0.50", "4.99", "9999999999.99"]))
BYTE_SIZES = [
    None,
    0,
    1,
    -131072,
    10239,
    10240,
    131072,
    10485248,
    5 * 1024**3,
    2**63 - 1,
]
DATABASES = ["main", "main", "main", "Main", "şube", "quiet"]
TABLE_NAMES = ["customer", "Customer", "payment", "rental", "film list"]
COLUMN_NAMES = [
    "id",
    "ID",
    "ApiSecret",
    "hashtag",
    "ſecret",
    "e mail",
    "pwd_ENCRYPTED_hash",
]
USERS = ["service", "service", "service", "ann", "bo", "PUBLIC", None]
ROLES = ["clerk_role", "lead_role", "role", "xrole", "postgres"]
CUSTOMER_IDS = [-3, 0, 1, 7, 148, 2**40, *range(10, 45)]
# Falls in the daylight saving time gap in some time zones, which must not shift UTC timestamps.
DST_GAP_TIMESTAMP = datetime(2024, 3, 10, 2, 30)


class EdgeCaseTableGenerator:
    """Generates test rows, with one public method per table. Output is deterministic for a given seed."""

    def __init__(self, seed):
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def shop_customers(self):
        return [self._customer(customer_id) for customer_id in CUSTOMER_IDS]

    def crm_customers(self):
        return self._with_copies(
            {
                "record_id": record_id,
                "customer_id": self._maybe(self._customer_id()),
                "company_name": self.pick(TEXTS),
                "country_code": self.pick(COUNTRY_VALUES),
                "region": self.pick(REGION_VALUES),
                "credit_limit": self.pick(LIMIT_STRINGS),
                "exported_at": self._time(DST_GAP_TIMESTAMP, 2),
            }
            for record_id in range(90)
        )

    def shop_orders(self):
        return [
            {
                "order_id": order_id,
                "customer_id": self._maybe(self._customer_id()),
                "employee_id": self._maybe(self.random.randrange(70)),
                "order_date": self._maybe(self._day(date(2024, 5, 28), 70)),
                "shipped_date": self._maybe(self._day(date(2024, 6, 28), 5), 0.3),
                "ship_region": self.pick(REGION_VALUES),
            }
            for order_id in range(100)
        ]

    def order_details(self):
        outlier = {
            "order_id": 1,
            "product_id": 2,
            "unit_price": Decimal("9999999999.99"),
            "quantity": 2**31 - 1,
        }
        line_items = [
            {
                "order_id": self._skewed(3, range(110)),
                "product_id": self._skewed(5, range(20)),
                "unit_price": self.pick(PRICES),
                "quantity": self.pick([None, -4, -1, 0, 1, 1, 2, 2, 4]),
                "discount": self.pick(DISCOUNTS),
            }
            for _ in range(300)
        ]
        return self._with_copies([outlier, *line_items])

    def products(self):
        return [
            {
                "product_id": product_id,
                "product_name": self.pick(TEXTS[1:]),
                "category_name": self.pick([None, "", "Tea", "Jam"]),
                "unit_price": self.pick(PRICES),
                "discontinued": self.pick([None, -1, 0, 1]),
            }
            for product_id in range(2, 25)
        ]

    def employees(self):
        deep_chain = {employee: employee - 1 for employee in range(1, 24)}
        random_managers = {
            employee: self._maybe(self._skewed(9, range(22, 66)))
            for employee in range(24, 60)
        }
        managers = {0: None, **deep_chain, **random_managers, 60: 60, 61: 62, 62: 61}
        return [
            {"employee_id": employee, "reports_to": manager}
            for employee, manager in managers.items()
        ]

    def rentals(self):
        return [self._rental(rental_id) for rental_id in range(0, 160, 2)]

    def payments(self):
        return [self._payment(payment_id) for payment_id in range(0, 160, 2)]

    def change_feed(self):
        return self._with_copies(
            self._feed_record(seq)
            for seq in self.random.sample(range(-100, 2**34, 2**22), 300)
        )

    def catalog_columns(self):
        return [
            {
                "db_name": db_name,
                "taken_at": datetime(2024, 12, 18) + timedelta(weeks=week),
                "table_schema": schema,
                "table_name": table,
                "column_name": column,
                "ordinal_position": self.random.randrange(1, 5),
                "data_type": self._mostly("text", "int"),
            }
            for db_name in dict.fromkeys([*DATABASES[:-1], "other", "last"])
            for week in self._some(range(5), 0.7)
            for schema in self._some(["public", "Public"], 0.8)
            for table in self._some(TABLE_NAMES, 0.8)
            for column in self._some(COLUMN_NAMES, 0.92)
        ]

    def statement_log(self):
        return self._with_copies(
            self._statement(stmt_id)
            for stmt_id in self.random.sample(range(2**34), 600)
        )

    def backup_runs(self):
        overrides = {"db_name": "main", "kind": "INCREMENTAL", "status": "SUCCEEDED"}
        chain = [
            {**self._backup_run(run_id), **overrides, "base_run_id": run_id - 1}
            for run_id in range(200, 220)
        ]
        chain[0]["kind"] = "FULL"
        return self._with_copies([*map(self._backup_run, range(150)), *chain])

    def _customer(self, customer_id):
        return {
            "customer_id": customer_id,
            "company_name": self.pick(TEXTS),
            "first_name": self.pick([None, "", "Ann", "Ann", "Updated"]),
            "last_name": self.pick([None, "User", "user", "O'Neil", "Lee", "Lee"]),
            "email": self.pick(EMAILS),
            "country": self.pick(COUNTRY_VALUES),
            "region": self.pick(REGION_VALUES),
            "store_id": self.pick([None, 1, 2, 3]),
            "active": self.pick([None, True, False]),
            "create_date": self.pick(
                [None, date(2019, 12, 31), date(2020, 1, 1), date(2021, 1, 1)]
            ),
            "notes": self.pick(TEXTS),
        }

    def _rental(self, rental_id):
        return {
            "rental_id": rental_id,
            "rental_date": self._time(DST_GAP_TIMESTAMP, 2),
            "customer_id": self._customer_id(),
            "inventory_id": self.random.randrange(3),
            "return_date": self._maybe(DST_GAP_TIMESTAMP, 0.5),
            "last_update": datetime(2024, 12, 31, 23, 59, 59, 120000),
        }

    def _payment(self, payment_id):
        return {
            "payment_id": payment_id,
            "customer_id": self._customer_id(),
            "rental_id": self._maybe(self.random.randrange(9)),
            "amount": self.pick(AMOUNTS),
            "payment_date": self._time(datetime(2024, 6, 30), 3),
        }

    def _feed_record(self, seq):
        def generate_key():
            return self._maybe(self._skewed(7, range(30)), 0.05)

        changed_at = self._time(datetime(2025, 1, 1), 28)
        return {
            **self._customer(7),
            **self._rental(7),
            **self._payment(7),
            **{
                name: generate_key()
                for name in ("customer_id", "rental_id", "payment_id")
            },
            "seq": seq,
            "table_name": self.pick(
                [
                    "shop_customers",
                    "shop_customers",
                    "rentals",
                    "payments",
                    "payments",
                    "Rentals",
                ]
            ),
            "is_delete": self.random.random() < 0.3,
            "actor": self.pick(USERS),
            "changed_at": self._mostly(changed_at, DST_GAP_TIMESTAMP),
            "received_at": changed_at
            + timedelta(hours=1, microseconds=self.pick([-1, 0, 1])),
        }

    def _statement(self, statement_id):
        command = self.pick(
            [
                *["SELECT"] * 4,
                "INSERT",
                "DELETE",
                "select",
                "GRANT",
                "REVOKE",
                "GRANT ROLE",
            ]
        )
        command = (
            self._skewed("REVOKE ROLE", [command])
            if command == "GRANT ROLE"
            else command
        )
        return {
            "statement_id": statement_id,
            "logged_at": self._time(datetime(2024, 12, 17), 25),
            "db_name": self.pick(DATABASES),
            "user_name": self.pick(USERS),
            "command": command,
            "object_name": self.pick(
                [*ROLES, *USERS[3:]]
                if "ROLE" in command
                else [*TABLE_NAMES[:3], "*", None]
            ),
            "privilege": self.pick(
                [None, "ALL", "ALL", "SELECT", "INSERT", "select", "TRUNCATE"]
            ),
            "grantee": self.pick([*USERS, *ROLES]),
            "argument": self._maybe(self.pick(ARGUMENT_STRINGS), 0.7),
            "received_at": DST_GAP_TIMESTAMP,
        }

    def _backup_run(self, run_id):
        finished_at = self._time(DST_GAP_TIMESTAMP - timedelta(days=20), 45)
        return {
            "run_id": run_id,
            "db_name": self.pick(DATABASES),
            "kind": self.pick(
                [
                    None,
                    "full",
                    "FULL",
                    "FULL",
                    "INCREMENTAL",
                    "INCREMENTAL",
                    "DIFFERENTIAL",
                ]
            ),
            "status": self.pick(
                [
                    *["SUCCEEDED"] * 8,
                    "FAILED",
                    "FAILED",
                    "failed",
                    "FAILED ",
                    "CANCELLED",
                    None,
                ]
            ),
            "size_bytes": self.pick(BYTE_SIZES),
            "started_at": self._maybe(
                finished_at - timedelta(seconds=self.pick([-0.5, 0, 59.999999, 3600]))
            ),
            "finished_at": finished_at,
            "base_run_id": self._maybe(run_id - self.pick([-1, 0, 1, 1, 2, 3])),
            "agent": self.pick(
                [None, "", "tool", "tool 4.1 linux", "tool  4.1", " tool 4.1", "tool "]
            ),
            "message": self.pick(TEXTS),
            "received_at": DST_GAP_TIMESTAMP,
        }

    def _customer_id(self):
        return self._skewed(7, [*CUSTOMER_IDS[:-5], 998, 999])

    def _skewed(self, hot_value, other_values):
        return hot_value if self.random.random() < 1 / 3 else self.pick(other_values)

    def _mostly(self, common_value, rare_value):
        return rare_value if self.random.random() < 0.04 else common_value

    def _maybe(self, value, null_probability=0.1):
        return None if self.random.random() < null_probability else value

    def _some(self, values, fraction):
        return [value for value in values if self.random.random() < fraction]

    def _day(self, start, days):
        return start + timedelta(days=self.random.randrange(days))

    def _time(self, start, days):
        return self._day(start, days) + timedelta(microseconds=self.pick([-1, 0, 0, 1]))

    def _with_copies(self, rows):
        rows = list(rows)
        rows += self._some(rows, 0.1) + [self.pick(rows)] * (len(rows) // 3)
        self.random.shuffle(rows)
        return rows

"""Small edge-case source tables with ties, nulls, duplicates, skewed keys and boundary timestamps.

All names, text and JSON are synthetic, and some values are intentionally malformed.
"""

from __future__ import annotations

import json
import random
from datetime import date, datetime, timedelta
from decimal import Decimal

from starloom.periods import FINAL_RUN, FIRST_RUN, PLACEHOLDER_DATE

_MICROSECOND = timedelta(microseconds=1)
_DAYS = [
    PLACEHOLDER_DATE,
    date(2020, 2, 29),
    date(2020, 12, 31),
    date(2021, 1, 1),
    date(2021, 12, 29),
    date(2022, 1, 2),
    date(2022, 7, 31),
    *(date(2022, 8, day) for day in (1, 10, 11, 12, 13, 14)),
    date(2022, 10, 2),
    date(2022, 12, 1),
    date(2022, 12, 28),
    date(2022, 12, 31),
    date(2023, 1, 1),
    date(2023, 3, 31),
    date(2023, 4, 1),
]
_MIDNIGHTS = [datetime(day.year, day.month, day.day) for day in _DAYS[1:]]
_CHANGE_TIMES = [
    midnight + offset
    for midnight in _MIDNIGHTS
    for offset in (-_MICROSECOND, 0 * _MICROSECOND, _MICROSECOND)
]
_ENTRY_TIMES = [
    *_MIDNIGHTS[2:8] * 3,
    *(
        FIRST_RUN + timedelta(days) + _MICROSECOND * n
        for days in (0, 1, 2, 3, 30)
        for n in (-1, 0, 1)
    ),
    FINAL_RUN,
    FINAL_RUN + _MICROSECOND,
]
_CUSTOMER_IDS = [-5, 0, *range(1, 22), 2**53 + 1, 2**63 - 1]
_PRODUCT_IDS = [-1, *range(1, 14), 2**40]
_NAMES = [
    None,
    "",
    " ",
    "Tani",
    "tani ",
    "TANI!",
    "O'Neil 100%",
    "a\\b\nc",
    "Été",
    "水产",
    "😀",
    "￮",
]
_WORDS = "The IS a fish Fish fresh yang dan di segar été é 水产 x² 42 don't o_o 👍 <b>".split()

EDGE_CASE_LINES = [
    None,
    "",
    " \t\r\n",
    " ",
    "null",
    "7",
    '"text"',
    "true",
    "plain words",
    '[{"id": 1}]',
    "{'id': 1}",
    '{"id": 1',
    '{"id": 1,}',
    '{"id": 1}{"id": 2}',
    '{"id": 1}, {"id": 2}',
    '{"id": 1} x',
    '{"id": 1}]',
    '{"id": 1}, "x"] [',
    '﻿{"id": 1}',
    '{"id": 01}',
    '{"id": 1, "rating": NaN}',
    '{"id": 1, "text": "raw\ttab"}',
    '{"id": 1} // note',
    "{}",
    '{"ID": 1}',
    '{"id": null}',
    '{"id": 5, "id": null}',
    '{"id": "1"}',
    '{"id": 1.0}',
    '{"id": 1e2}',
    '{"id": true}',
    '{"id": [1]}',
    '{"id": 9223372036854775808}',
    '{"id": 9223372036854775807, "rating": 2147483648}',
    '{"id": -9223372036854775808, "rating": -2147483648}',
    ' \n{"id": -0, "rating": 4.0, "text": 7, "meta": "web"}\t ',
    '{"id": "x", "id": 2, "rating": 1, "rating": "4", "meta": {"lang": 1, "lang": "en"}}',
    '{"\\u0069d": 3, "text": "CAF\\u00c9 \\ud83d\\udc4d The \\"end\\"\\u0000",'
    ' "meta": {"source": ""}}',
    '{"id": 3, "text": "İSTANBUL ΟΔΟΣ Straße", "meta": {"lang": null}, "meta.lang": "xx"}',
    '{"id": 4, "text": "", "posted_at": "2022-02-25T23:13:31", "product_id": 1099511627776}',
    '{"id": 4, "text": "the a !!", "posted_at": "2022-02-30T00:00:00"}',
    '{"id": 5, "posted_at": "2022-02-25 23:13:31"}',
    '{"id": 5, "posted_at": "2022-02-25T23:13:31Z"}',
    '{"id": 5, "posted_at": "2022-02-25T23:13:31\\n"}',
    '{"id": 5, "posted_at": "2022-02-25T24:00:00"}',
    '{"id": 5, "posted_at": "0000-01-01T00:00:00"}',
    '{"id": 5, "posted_at": "2022-03-13T02:30:00", "text": {"a": 1}, "replies": {"text": "x"}}',
    '{"id": 6, "replies": [null, {"author": "a", "text": 1}, [], "s", {},'
    ' {"text": "t", "text": " u"}]}',
    '{"id": 6, "replies": [], "big": 1e999}',
    '{"id": 7, "replies": "[{}]", "meta": "{\\"lang\\": \\"en\\"}", "meta": [{"lang": "en"}]}',
    '{"replies": [{"author": "nobody"}]}',
]

EDGE_CASE_FILES = [
    None,
    "",
    "[]",
    "{}",
    "null",
    '"[{}]"',
    "<html>502</html>",
    '{"error": "quota"}',
    '[{"id": 1}, {"id": 2',
    '[{"id": 1}] [{"id": 2}]',
    '[{"id": 1},]',
    '{"id": {"0": 1}, "text": null}',
    '{"id": {"0": 1}, "text": ["a"]}',
    '{"id": {}, "text": {}}',
    '\n [null, {"id": 1, "text": "The fish"}, 3, [], {}, {"id": 1, "rating": 4.5, "Rating": 1E2}] ',
    '[{"id": 1, "id": "2", "meta": {"lang": "en", "deep": {"x": 1}}, "meta.lang": "id"}]',
    '[{"id": 123456789012345678901234567890123456789012345, "text": "1234567890123456789012"}]',
    '[{"12345678901234567890a": 100000000000000000000.0, "12345678901234567890b": -0.0, "": true}]',
    '{"id": {"0": 7, "3": 8, "3": 9}, "text": {"3": "ok", "a.b\\"": "odd label", "": null}}',
    '{"id": 5, "id": {"x": 1}, "meta": {"x": {"lang": "id"}, "y": "id"},'
    ' "tags": {"y": [{"a": 1}]}}',
    '{"text": {"1": "lost"}, "text": {"2": "kept"}}',
]


def make_edge_case_tables(seed: int) -> dict[str, list[tuple]]:
    """Generate rows for every source table, satisfying only key and required-column constraints."""
    generator = _EdgeCaseGenerator(random.Random(seed))
    return {
        **generator.documents(),
        **generator.change_logs(),
        **generator.review_feeds(),
        **generator.books(),
    }


class _EdgeCaseGenerator:
    def __init__(self, rng: random.Random) -> None:
        self.rng = rng
        self.orders = [f"SO-{n}" for n in range(150)] + [
            "so-1",
            "SO-é",
            "",
            "SO-😀",
            "SO-￮",
        ]
        self.invoices = [f"INV-{n}" for n in range(200)]

    def any_of(self, values, nulls=0.1):
        return None if self.rng.random() < nulls else self.rng.choice(values)

    def skewed(self, values, nulls=0.1):
        return values[2] if self.rng.random() < 1 / 3 else self.any_of(values, nulls)

    def entered(self):
        return self.rng.choice(_ENTRY_TIMES)

    def typed(self, document_numbers):
        number = self.skewed(document_numbers, nulls=0.03)
        if number is None or self.rng.random() < 0.9:
            return number
        return self.rng.choice(
            [number.lower(), f" {number} ", f"{number}\t", "SO-É", "none"]
        )

    def with_repeats(self, rows):
        rows = rows + self.rng.choices(rows, k=len(rows) // 5) + rows[:1] * 20
        return self.rng.sample(rows, len(rows))

    def documents(self):
        pick, pick_entry_time = self.any_of, self.entered
        prices = [
            Decimal(price) for price in ("0.00", "0.01", "4.00", "9999999999999999.99")
        ]
        quantities = [-(2**31), -3, 0, 1, 1, 2, 5, 2**31 - 1]
        orders = [
            (n, self.skewed(_CUSTOMER_IDS), pick(_DAYS), pick_entry_time())
            for n in self.orders
        ]
        pick_noisy_key = self.typed
        pick_skewed = self.skewed
        lines = self.with_repeats(
            [
                (
                    pick_noisy_key(self.orders),
                    pick_skewed(_PRODUCT_IDS),
                    pick(quantities),
                    pick(prices),
                    entered_at,
                )
                for entered_at in self.rng.choices(_ENTRY_TIMES, k=500)
            ]
        )
        # Simulate re-entered orders: unchanged, with one line duplicated, and with two values swapped.
        for order_number, customer_id, order_date, _ in orders[3:25]:
            order_lines = [line[1:] for line in lines if line[0] == order_number]
            swapped_lines = [
                (quantity, product_id, *rest)
                for product_id, quantity, *rest in order_lines
                if not product_id
            ]
            for suffix, copied_lines in {
                "a": order_lines,
                "b": order_lines + order_lines[:1],
                "c": swapped_lines,
            }.items():
                orders.append(
                    (order_number + suffix, customer_id, order_date, pick_entry_time())
                )
                lines += [(order_number + suffix, *line) for line in copied_lines]
        names = _NAMES + [f"Farm {n}" for n in range(60)]
        return {
            "customers": self.with_repeats(
                [
                    (self.skewed(_CUSTOMER_IDS), pick(names), pick_entry_time())
                    for _ in range(60)
                ]
            ),
            "products": [
                (
                    product_id,
                    pick(_NAMES),
                    self.skewed(["Feed", "", "feed", "nets"]),
                    pick_entry_time(),
                )
                for product_id in _PRODUCT_IDS[1:]
            ],
            "order_headers": orders,
            "order_lines": lines,
            "invoices": [
                (n, pick_noisy_key(self.orders), pick(_DAYS), pick_entry_time())
                for n in self.invoices
            ],
            "payments": [
                (
                    f"PAY-{n}",
                    self.typed(self.invoices),
                    pick(_DAYS, 0.04),
                    pick_entry_time(),
                )
                for n in range(600)
            ],
        }

    def books(self):
        amounts = [
            Decimal(usd) for usd in ("-4.00", "0.00", "0.01", "4.00", "4.00", "12.00")
        ]

        def make_postings(document_numbers):
            posted_numbers = [
                *document_numbers[10:],
                *(self.typed(document_numbers) for _ in range(100)),
            ]
            return [
                (n, number, self.any_of(amounts))
                for n, number in enumerate(posted_numbers)
            ]

        payment_numbers = [f"PAY-{n}" for n in range(600)]
        return {
            "invoice_amounts": make_postings(self.invoices),
            "payment_amounts": make_postings(payment_numbers),
        }

    def change_logs(self):
        pick = self.any_of

        def make_change_log(count, make_payload):
            changes = [
                (n, *make_payload(), pick(_CHANGE_TIMES), self.entered())
                for n in range(-3, count)
            ]
            return self.with_repeats(changes)

        operations = ["update", "update", "delete", "UPDATE", "insert"]
        prices = [Decimal("0.01"), Decimal("5.00")]
        return {
            "order_changes": make_change_log(
                120,
                lambda: (
                    self.typed(self.orders) or "none",
                    pick(operations, 0),
                    pick(_CUSTOMER_IDS),
                    pick(_DAYS),
                ),
            ),
            "customer_changes": make_change_log(
                500,
                lambda: (
                    self.skewed(_CUSTOMER_IDS[1:]),
                    pick(["Tani"] * 6 + ["tani "]),
                    pick(["farm", "farm", "shop", "Farm"], 0.2),
                    pick(["Kota"], 0.3),
                    pick([*_CUSTOMER_IDS, 999], 0.94),
                ),
            ),
            "product_changes": make_change_log(
                300,
                lambda: (
                    self.skewed(_PRODUCT_IDS),
                    pick(["Net"]),
                    pick(["nets"]),
                    pick(prices, 0.2),
                ),
            ),
        }

    def review_feeds(self):
        pick, rng = self.any_of, self.rng

        def make_text():
            words = rng.choices(_WORDS, k=rng.choice([0, 1, 3, 8, 40]))
            return pick([rng.choice([" ", " ", "\t", ", ", "\n"]).join(words)])

        def make_meta():
            lang = pick(["en", "EN", "id", "id ", "fr"])
            return pick([{"lang": lang, "source": pick(["web", "Web"])}])

        def make_tags():
            return pick(
                [
                    rng.choices(
                        ["Bulk", " bulk ", "", " ", None, "\tx"], k=rng.randrange(4)
                    )
                ]
            )

        def make_record():
            review_id = pick(range(20))
            rating = pick([1, 5, "4"])
            return {
                "id": review_id,
                "rating": rating,
                "text": make_text(),
                "meta": make_meta(),
            }

        reviews = [
            (
                self.skewed(range(120)),
                self.skewed(_PRODUCT_IDS),
                pick([0, 1, 2, 3, 4, 5, 10]),
            )
            + (
                make_text(),
                make_meta(),
                make_tags(),
                pick([*_CHANGE_TIMES, datetime(1969, 12, 28, 23)]),
            )
            for _ in range(250)
        ]
        lines = EDGE_CASE_LINES + [json.dumps(make_record()) for _ in range(40)]
        files = EDGE_CASE_FILES + [
            json.dumps([make_record(), make_record()], indent=1) for _ in range(5)
        ]
        return {
            "reviews": [
                (n, *review) for n, review in enumerate(self.with_repeats(reviews))
            ],
            "review_lines": [(n, self.entered(), raw) for n, raw in enumerate(lines)],
            "review_files": [
                (n, "r.json", self.entered(), content)
                for n, content in enumerate(files)
            ],
        }

"""Small edge-case source tables with nulls, ties, duplicates, skewed keys and malformed text.

All data is synthetic, including the card numbers and corrupt records.
Values are sampled from small pools to force every kind of collision.
"""

import hashlib
import json
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path
from random import Random

import pyarrow.parquet as pq

from martwright.cards.queries import SETTLEMENT_CARD
from martwright.functions.rules import ISSUED, NOT_ISSUED, PAYMENT_METHODS
from martwright.payments.feed import FEED_FIELDS
from martwright.schemas import PAYMENTS_SCHEMA, SOURCE_TABLE_SCHEMAS
from martwright.sources.card_extracts import LAYOUTS
from tests.support import arrow_table

TEXTS = [
    "",
    " ",
    " a ",
    "A",
    "a",
    "a;b,c",
    'say "hi"',
    "\\N",
    "back\\",
    "x\ny\r\nz",
    "#é😀",
    "null",
]
AMOUNTS = [
    None,
    *map(Decimal, "0 -5.25 99.50 300 300.01 450 9999999999999999.99".split()),
]
DAYS = [
    date(2024, 7, 1),
    date(2024, 7, 10),
    date(2024, 7, 11),
    date(2024, 7, 31),
    date(2024, 8, 1),
]
CARDS = [SETTLEMENT_CARD, "", "42", *(f"{number:016d}" for number in range(40, 52))]

# In America/New_York, the first timestamp falls in a DST gap and the second in a DST overlap.
_BASE_TIMESTAMPS = [
    datetime(2024, 3, 10, 2, 30),
    datetime(2024, 11, 3, 1, 30),
    datetime(2024, 7, 10),
]
_TIME_OFFSETS = [
    *(timedelta(minutes=minutes) for minutes in (-30, 0, 0, 30, 60, 90, 120)),
    *(
        timedelta(minutes=minutes, microseconds=1)
        for minutes in (0, 60, 150, 30 * 24 * 60)
    ),
    *(timedelta(days=days) for days in (6, 7, 30)),
]

_JSON_TIMESTAMPS = [
    '"2024-03-10 02:30:00"',
    '"2024-08-01 10:00:00.5"',
    '"2024-08-01 10:00:00.000001"',
]
_BAD_JSON_TIMESTAMPS = [
    '""',
    '"2024-02-30 10:00:00"',
    '"2024-08-01"',
    '"2024-08-01T10:00:00"',
    "17",
]
_JSON_AMOUNTS = [
    "10",
    "2.345",
    "2.355",
    "-2.345",
    "2.3451",
    "1e2",
    '"7.125"',
    '"-007"',
    "null",
]
_BAD_JSON_AMOUNTS = [
    '""',
    '"12,50"',
    '" 5"',
    '"1e2"',
    "true",
    "[1]",
    '"9999999999999999.995"',
]


def md5(text: str) -> str:
    return hashlib.md5(text.encode()).hexdigest()


def write_tables(output_dir: Path, tables: dict[str, list]) -> str:
    """Write every source table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, schema in SOURCE_TABLE_SCHEMAS.items():
        pq.write_table(
            arrow_table(schema, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    gen = _RowGenerator(seed)
    return {
        "cards": gen.with_copies(gen.order, 150),
        "card_status": gen.with_copies(gen.status, 150),
        "card_transactions": gen.with_copies(gen.transaction, 250),
        "run_log": gen.with_copies(gen.logged_run, 700),
        "extract_lines": [(3 * n, *gen.extract_line()) for n in range(400)],
        "payments": [gen.payment(f"id-{n}") for n in range(250)],
        "payment_feed": [(2 * n, gen.moment(), gen.feed_payload()) for n in range(300)],
        "payment_changes": [
            (2 * n, gen.moment(), gen.change_message()) for n in range(300)
        ],
        "api_responses": [(n, *gen.response()) for n in range(120)],
        "reviewed_payments": [
            (*gen.payment(f"id-{n // 2}"), n, gen.mostly(False, True, None))
            for n in range(90)
        ],
    }


class _RowGenerator(Random):
    def with_copies(self, make_row, count: int) -> list[tuple]:
        rows = [make_row() for _ in range(count)]
        return rows + self.choices(rows, k=count // 10) + [rows[0]] * (count // 10)

    def mostly(self, default, *alternatives, share: float = 0.85):
        return default if self.random() < share else self.choice(alternatives or [None])

    def skewed(self, values: list):
        """Sample with skew, returning the first value more than a third of the time."""
        return self.mostly(self.choice(values), values[0], share=0.66)

    def moment(self) -> datetime:
        return self.choice(_BASE_TIMESTAMPS) + self.choice(_TIME_OFFSETS)

    def text(self) -> str | None:
        return self.mostly(self.choice(TEXTS))

    def dates(self) -> tuple:
        day = self.choice(DAYS)
        return self.mostly(day, None, *DAYS), day

    def order(self) -> tuple:
        card = self.mostly(self.skewed(CARDS), *map(str, range(100)), share=0.7)
        url = self.mostly(
            self.choice(["p?x#y", "p#y?x", "P", "?", "q" * 3000]), *TEXTS, None
        )
        cookie = self.mostly(f"c{self.randrange(150)}", *TEXTS, None)
        return (
            self.mostly(md5(card)),
            self.mostly(self.moment()),
            url,
            cookie,
            *self.dates(),
        )

    def status(self) -> tuple:
        card = self.skewed(CARDS)
        hash_variants = (
            md5(card).upper(),
            md5(card.zfill(16)),
            md5(self.choice(CARDS)),
            None,
        )
        status = self.mostly(
            ISSUED, NOT_ISSUED, ISSUED + " ", "", "😀", "ｚ", None, share=0.5
        )
        stored_hash = self.mostly(md5(card), *hash_variants, share=0.7)
        return (
            status,
            self.mostly(self.moment()),
            self.mostly(card),
            stored_hash,
            *self.dates(),
        )

    def transaction(self) -> tuple:
        card = self.mostly(self.skewed(CARDS))
        return card, self.choice(AMOUNTS), self.mostly(self.moment()), *self.dates()

    def logged_run(self) -> tuple:
        edge_case_names = (
            "__HIVE_DEFAULT_PARTITION__",
            "я" * 200,
            "a/b=c%41",
            "007",
            "7",
            None,
        )
        name = self.mostly(
            self.skewed(["hot", "вклады", "calm"]), *TEXTS, *edge_case_names
        )
        day = self.mostly(
            date(2024, 6, 15) + timedelta(days=self.randrange(55)), share=0.97
        )
        count = self.mostly(
            self.choice([100, 101, 3]), 0, 50, 200, 202, -4, 2**40, None, share=0.6
        )
        return name, day, count, self.mostly(self.moment(), share=0.95)

    def payment(self, transaction_id: str) -> tuple:
        user_id = self.mostly(self.skewed(["guest", "", *(f"u{n}" for n in range(45))]))
        ip_address = self.mostly(f"10.0.0.{self.randrange(400)}", "gateway", share=0.55)
        return (
            *(
                transaction_id,
                user_id,
                self.mostly(self.moment()),
                self.choice(AMOUNTS),
            ),
            *(
                self.choice(["USD", "usd", "", None]),
                self.text(),
                self.mostly("X"),
                self.text(),
            ),
            self.choice([*PAYMENT_METHODS, "cash", None]),
            *(
                self.mostly(ip_address),
                self.choice(["", "DISCOUNT10", " ", None]),
                self.text(),
            ),
        )

    def extract_line(self) -> tuple[str, str]:
        layout = self.choice(LAYOUTS)
        day = self.choice(DAYS[:3])
        card = self.choice(CARDS[:5])
        name = layout.file_name(day)
        bad_names = (
            name + ".bak",
            name.title(),
            name + "\n",
            "x" + name,
            "cards_2024-02-30.csv",
        )
        bad_times = (
            "",
            "2024-07-01 24:00:00",
            "2024-07-01 10:00:00.5",
            " 2024-07-01 10:00:00",
        )
        amounts = (
            "",
            "300.005",
            "300.015",
            '"-1"',
            "12,50",
            ".5",
            "1.",
            "1e2",
            "٣",
            "9" * 17,
        )
        values = {
            layout.time_column: self.mostly(
                f"{self.moment():%Y-%m-%d %H:%M:%S}", *bad_times
            ),
            "load_date": self.mostly(
                str(day), "", '""', "2024-7-1", "2024-07-02", "0000-01-01"
            ),
            "amount": self.mostly("450", *amounts, share=0.5),
            "card_num": card,
            "card_num_md5": md5(card),
            "status": self.choice([ISSUED, f'"{ISSUED}"', f" {ISSUED}", ""]),
            "url": self.choice(
                ['"a;b"', '"say ""hi"";"', '""', '""""', "top ", 'in"side', "\\"]
            ),
            "cookie": self.choice(["17", "-3", "1.5", ""]),
        }
        line = ";".join(values[column] for column in layout.schema.names)
        bad_lines = (
            "",
            " ",
            layout.header,
            LAYOUTS[0].header,
            line + ";",
            line.rpartition(";")[0],
        )
        return self.mostly(name, *bad_names), self.mostly(line, *bad_lines)

    def json_object(self, fields: dict[str, str]) -> str:
        sampled_fields = (
            f'"{name}":{value}'
            for name, value in fields.items()
            if self.random() < 0.96
        )
        return "{" + ",".join(sampled_fields) + "}"

    def damaged(self, text: str) -> str | None:
        malformed = (
            None,
            "",
            "null",
            "42",
            text[:-1],
            text + " x",
            f"{text},{text}",
            f"[{text}]",
        )
        return self.mostly(
            text, *malformed, f" {text}\n", text.replace('"', "'"), json.dumps(text)
        )

    def json_payment(self, field_names) -> str:
        key = self.mostly(
            self.skewed(["hot", "", "id-1 ", *(f"id-{n}" for n in range(235, 275))])
        )
        values = dict.fromkeys(PAYMENTS_SCHEMA.names, json.dumps(self.text())) | {
            "transaction_id": json.dumps(key),
            "payment_ts": self.mostly(
                self.choice(_JSON_TIMESTAMPS), "null", *_BAD_JSON_TIMESTAMPS
            ),
            "amount": self.mostly(self.choice(_JSON_AMOUNTS), *_BAD_JSON_AMOUNTS),
            "merchant_name": json.dumps(
                self.mostly(self.text(), "😀" * 255, "m" * 256)
            ),
        }
        return self.json_object(
            dict(zip(field_names, values.values(), strict=True)) | {"extra": "{}"}
        )

    def feed_payload(self) -> str | None:
        return self.damaged(self.json_payment(FEED_FIELDS))

    def change_message(self) -> str | None:
        seq = str(2**60 + self.randrange(40))
        fields = {
            "op": self.mostly(
                self.choice(['"c"', '"u"', '"u"', '"d"']), '"U"', '"t"', "null"
            ),
            "seq": self.mostly(seq, "-1", '"5"', "1.5", "null", "9" * 20),
            "before": self.mostly(
                self.json_payment(PAYMENTS_SCHEMA.names), "null", "5", "[{}]"
            ),
            "after": self.mostly(
                self.json_payment(PAYMENTS_SCHEMA.names), "null", '"gone"'
            ),
        }
        return self.damaged(self.json_object(fields))

    def launch(self) -> str:
        mistyped_values = (
            "null",
            '"5"',
            '"true"',
            "1.5",
            "1",
            "true",
            "[]",
            '{"name":3}',
        )

        def make_payload() -> str:
            fields = {
                "payload_id": '"P"',
                "mass_kg": "12.5",
                "customers": '["a",null,{}]',
            }
            fuzzed_fields = {
                name: self.mostly(value, *mistyped_values)
                for name, value in fields.items()
            }
            return self.mostly(self.json_object(fuzzed_fields), *mistyped_values)

        fields = {
            "launch_id": self.choice(["1", "2", "-3", str(2**62 + 1)]),
            "mission": json.dumps(self.mostly("Ω", *TEXTS)),
            "launch_date": self.mostly('"2024-02-29"', '"2023-02-29"', '"2024-2-9"'),
            "success": self.mostly("true", "false"),
            "vehicle": '{"name":"V","stages":2}',
            "payloads": f"[{','.join(make_payload() for _ in range(self.randrange(3)))}]",
            "Mission": '""',
        }
        fuzzed_fields = {
            name: self.mostly(value, *mistyped_values) for name, value in fields.items()
        }
        return self.mostly(self.json_object(fuzzed_fields), *mistyped_values)

    def response(self) -> tuple:
        url = self.skewed(["hot", "HOT", *(f"url-{n}" for n in range(25))])
        launches = f"[{','.join(self.launch() for _ in range(self.randrange(5)))}]"
        body = self.damaged(
            self.mostly(launches, '{"error":"busy"}', "{}", "<html>", share=0.9)
        )
        return url, self.moment(), self.mostly(200, None, 404, 503), body

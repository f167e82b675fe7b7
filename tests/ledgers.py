"""Input table builders for tests. All names, addresses, chat turns and malformed CSV lines are synthetic."""

import random
from datetime import date, datetime, timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from remitwatch.schemas import TABLE_SCHEMAS

AS_OF = date(2024, 6, 30)
RUN_TIME = datetime(2024, 6, 30, 6)
LOADED_AT = datetime(2024, 6, 29, 6)

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "decimal(12,2)": pa.decimal128(12, 2),
    "timestamp_ntz": pa.timestamp("us"),
}


def create_arrow_table(name: str, rows=()) -> pa.Table:
    """Build the named input table from dicts. Omitted columns are null, except ``loaded_at``, which has a default."""
    columns = (column.split() for column in TABLE_SCHEMAS[name].split(", "))
    schema = pa.schema(
        [(column, _ARROW_TYPES[data_type]) for column, data_type in columns]
    )
    return pa.Table.from_pylist(
        [{"loaded_at": LOADED_AT, **row} for row in rows], schema
    )


def create_df(spark, name: str, rows=()):
    return spark.createDataFrame(create_arrow_table(name, rows), TABLE_SCHEMAS[name])


def write_tables(folder: Path, **tables) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            create_arrow_table(name, tables.get(name, ())), folder / f"{name}.parquet"
        )
    return str(folder)


def money(amount) -> Decimal | None:
    return None if amount is None else Decimal(str(amount)).quantize(Decimal("0.01"))


def day(value) -> date | None:
    return date.fromisoformat(value) if isinstance(value, str) else value


def make_vendor(vendor_id, name=None, category="Freight", tier="A", email=None) -> dict:
    name = f"Firm {vendor_id}" if name is None else name
    return {
        "vendor_id": vendor_id,
        "vendor_name": name,
        "category": category,
        "credit_tier": tier,
        "contact_email": email,
    }


def make_order(
    po_id,
    vendor_id,
    total=100,
    status="open",
    department="Sourcing",
    po_date="2023-01-01",
) -> dict:
    return {
        "po_id": po_id,
        "vendor_id": vendor_id,
        "po_date": day(po_date),
        "total_amount": money(total),
        "status": status,
        "department": department,
    }


def make_invoice(
    invoice_id,
    vendor_id,
    amount=100,
    due="2024-01-31",
    po_id=None,
    status="paid",
    issued=None,
) -> dict:
    return {
        "invoice_id": invoice_id,
        "po_id": po_id,
        "vendor_id": vendor_id,
        "invoice_date": day(issued),
        "amount": money(amount),
        "due_date": day(due),
        "status": status,
    }


def make_payment(
    payment_id,
    vendor_id,
    payment_date="2024-02-01",
    amount=100,
    invoice_id=None,
    disputed=False,
) -> dict:
    return {
        "payment_id": payment_id,
        "invoice_id": invoice_id,
        "vendor_id": vendor_id,
        "payment_date": day(payment_date),
        "amount": money(amount),
        "is_disputed": disputed,
    }


def message(message_id, payload: dict, changed_hour=0, delay=timedelta()) -> dict:
    changed_at = RUN_TIME + timedelta(hours=changed_hour)
    return {
        "message_id": message_id,
        **payload,
        "changed_at": changed_at,
        "sent_at": changed_at + delay,
    }


def make_chat(chat_id, *turns) -> list[dict]:
    return [
        {"chat_id": chat_id, "turn": turn, "role": role, "content": content}
        for turn, (role, content) in enumerate(turns)
    ]


VALID_FILES = {
    "vendors": [
        "vendor_id,vendor_name,category,credit_tier,registration_date,is_active,contact_email",
        'V1,"Alder, ""Birch"" \\ Co",Freight,A,2020-02-29,TRUE,',
        "V2, Cedar ,Tooling,,,false,desk@cedar.example",
    ],
    "purchase_orders": [
        "po_id,vendor_id,po_date,total_amount,status,department",
        "O1,V1,2024-01-01,250.5,open,Ops",
    ],
    "invoices": [
        "invoice_id,po_id,vendor_id,invoice_date,amount,due_date,status",
        "I1,O1,V1,2024-01-01,-9999999999.99,2024-01-31,paid",
    ],
    "payments": [
        "",
        '"memo","amount","payment_id","is_disputed","vendor_id","payment_date","invoice_id"',
        '"path\\","10","Y1","","V1","2024-02-05","I1"',
        "",
        '"a, b",20.25,Y2,true,V1,2024-02-06,',
    ],
}


def drop(drop_id, more: dict | None = None, **replaced) -> list[dict]:
    """Build a file drop's lines from ``VALID_FILES``, overriding ``replaced`` files and appending ``more`` lines."""
    files = {
        name: [*lines, *(more or {}).get(name, [])]
        for name, lines in {**VALID_FILES, **replaced}.items()
    }
    return [
        {
            "drop_id": drop_id,
            "file_name": f"{name}.csv",
            "line_no": line_no,
            "line": line,
        }
        for name, lines in files.items()
        for line_no, line in enumerate(lines, start=1)
    ]


def _make_edge_case_drops() -> list[dict]:
    bad_amounts = ["1e3", " 5", "+5", "5.", ".5", "1.234", "12345678901", "٣", "5\n"]
    bad_dates = [
        "2023-02-29",
        "2024-1-05",
        "2024-01-05 ",
        "2024-01-05T00",
        "20240105",
        "0000-01-01",
    ]
    bad_vendors = [
        "V3,short",
        f"V4,{'é' * 201},Freight,A,,,",
        'V5,"",Freight,A,,,',
        "V6,Unsure,Freight,A,,yes,",
    ]
    headers_only = {
        name: [next(filter(None, lines))] for name, lines in VALID_FILES.items()
    }
    drops = [
        drop(1),
        drop(2, **headers_only),
        drop(3, payments=[""], notes=["not,a,table"]),
        drop(4, vendors=[]),
        drop(
            5,
            invoices=[
                "po_id,vendor_id,invoice_date,amount,due_date,status",
                "O1,V1,,,,",
            ],
        ),
        drop(
            6,
            {"payments": [f",{text},B{i},,V1,," for i, text in enumerate(bad_amounts)]},
        ),
        drop(
            7,
            {"payments": [f",1,D{i},,V1,{text}," for i, text in enumerate(bad_dates)]},
        ),
        drop(
            8,
            {
                "payments": [
                    ",1,Y1,,V1,,",
                    ",1,Y1,,V1,,",
                    ",1,,,V9,,I9",
                    ",1,y1,,v1,,",
                    " ",
                    ",1,Y3,,V1,,,",
                ]
            },
        ),
        drop(
            9,
            {
                "vendors": bad_vendors,
                "purchase_orders": ["O2,V3,,,,", "O3,V4,,,,", "O4,V5,,,,"],
            },
        ),
        drop(10, {"vendors": [f"{'V' * 50},{'😀' * 200},Freight,C,,,"]}),
        drop(11, {"vendors": ["V3,No Category,,A,,,"]}),
        drop(12, {"vendors": ["V3,Odd Tier,Freight,c,,,"]}),
        drop(13, {"invoices": ["I2,,,,,,"]}),
        drop(14, {"payments": [",1,Y3,,V1,2026-01-01,I1"]}),
        drop(
            15,
            vendors=[],
            purchase_orders=[],
            invoices=[],
            payments=[],
            Payments=["payment_id", "Y1"],
        ),
    ]
    return [line for lines in drops for line in lines]


def _make_edge_case_vendors(rng: random.Random) -> list[dict]:
    names = ["Alder-Birch", "Cedar Ltd", "Elm-Oak", " cedar LTD ", "Ébène-Жорвекс"]
    names += ['Fir, "Hazel" \\', "Two\nLines", "", "-"]
    emails = [None, "", " ", "a@x.example", " A@X.example", "b@x.example", "cedar ltd"]
    return [
        make_vendor(
            f"V{i:02d}",
            (
                names[i]
                if i < len(names)
                else rng.choice([f"Firm {i}", f"Firm-{i // 3:04d}"])
            ),
            rng.choice(
                [
                    "Freight",
                    "Freight",
                    "freight",
                    "Tooling",
                    "Tooling ",
                    "Éclairage",
                    "",
                    None,
                ]
            ),
            rng.choice(["A", "B", "C", "C", "C", "c", "C ", "", None]),
            rng.choice([*emails, *[f"{i // 2}@x.example"] * 12]),
        )
        for i in range(70)
    ]


def _make_boundary_payments() -> list[dict]:
    """Build payments at and around each fraud pattern and outlier trimming threshold."""
    daily_counts_by_vendor = {
        "V60": {0: 8, 1: 7},
        "V61": {0: 1, 60: 2, 61: 1, 62: 2, 63: 1},
        "V62": {0: 1, 59: 5, 200: 4, 203: 1},
        "V63": {0: 5, 60: 9, 62: 1},
        "V98": {0: 1, 300: 5},
        None: {0: 9, 100: 5},
    }
    rows = [
        (
            vendor_id,
            date(2023, 1, 1) + timedelta(offset),
            [50_000, 49_000, "50000.01", 2.5, -3.5, -0.5, None][i % 7],
        )
        for vendor_id, daily_counts in daily_counts_by_vendor.items()
        for offset, count in daily_counts.items()
        for i in range(count)
    ]
    amounts_by_vendor = {
        "V64": [0.1] * 12,
        "V65": [*[100] * 17, 70, 130],
        "V66": [*range(40), *(10**power for power in range(3, 10))],
        "V67": [None, None],
    }
    rows += [
        (vendor_id, None, amount)
        for vendor_id, amounts in amounts_by_vendor.items()
        for amount in amounts
    ]
    return [make_payment(f"Z{i}", *row) for i, row in enumerate(rows)]


def _make_edge_case_chats() -> list[dict]:
    questions = [
        "why is BIRCH risky?",
        "cedar",
        "is cedar ltd safe?",
        "elm-oak",
        "ÉBÈNE or жорвексом 😀",
        "firm",
        "alder and cedar ltd",
        "two\nlines",
        "\x1f padded  \x1f\xa0\n",
        "",
        None,
        *("😀" * padding + "cedar ltd" for padding in (246, 247, 250, 255, 256, 5000)),
    ]
    chats = [
        make_chat(i, ("user", "hello"), ("assistant", "hi"), ("user", text))
        for i, text in enumerate(questions)
    ]
    chats += [
        make_chat(100, ("assistant", "nobody asked about alder")),
        make_chat(
            101,
            ("system", "x"),
            ("User", "alder"),
            ("user", "birch"),
            ("user", "birch"),
            ("assistant", "so it is"),
        ),
        [
            {**row, "turn": row["turn"] * 9000 - 1}
            for row in make_chat(102, *[("user", "firm 12"), ("assistant", None)] * 6)
        ],
    ]
    return [turn for turns in chats for turn in turns]


def write_edge_case_tables(folder: Path, seed: int = 7) -> str:
    """Write small tables with many nulls, ties, orphan keys, spelling variants, extreme values and one hot vendor key."""
    rng = random.Random(seed)

    def maybe_null(value, probability=0.08):
        return None if rng.random() < probability else value

    def random_vendor_id():
        return maybe_null(
            rng.choices(["V00", f"V{rng.randrange(55):02d}", "V99"], [30, 68, 2])[0],
            0.04,
        )

    def random_date():
        return maybe_null(date(2021, 11, 1) + timedelta(rng.randrange(1000)))

    def random_amount():
        return rng.choice(
            [
                None,
                0,
                -25,
                100,
                100,
                60_000,
                "9999999999.99",
                *[rng.randrange(10**7) / 100] * 9,
            ]
        )

    orders = [
        make_order(
            f"O{i}",
            random_vendor_id(),
            random_amount(),
            rng.choice(["open", "open", "closed", "cancelled", "Open", "", None]),
            rng.choice(["Ops", "ops", "Legal", None]),
            random_date(),
        )
        for i in range(200)
    ]
    statuses = ["paid", "paid", "paid", "overdue", "pending", " paid", None]
    invoices = [
        make_invoice(
            f"I{i}",
            random_vendor_id(),
            random_amount(),
            random_date(),
            maybe_null(f"O{i % 210}"),
            rng.choice(statuses),
            random_date(),
        )
        for i in range(400)
    ]

    def random_payment(payment_id):
        invoice = rng.choice(invoices)
        days_late = timedelta(
            rng.choice([-6, -5, 365, 366, *[0, 1, 5, 15, 16, 30, 31] * 6])
        )
        payment_date = maybe_null(
            invoice["due_date"] + days_late if invoice["due_date"] else random_date()
        )
        invoice_id = rng.choices(
            [invoice["invoice_id"], "I-unknown", None], [90, 5, 5]
        )[0]
        amount = rng.choice([invoice["amount"], random_amount()])
        return make_payment(
            payment_id,
            random_vendor_id(),
            payment_date,
            amount,
            invoice_id,
            maybe_null(rng.random() < 0.08),
        )

    payments = [
        {
            **row,
            "loaded_at": LOADED_AT - timedelta(hours=rng.randrange(3), microseconds=1),
        }
        for row in [
            *(random_payment(f"Y{i}") for i in range(700)),
            *_make_boundary_payments(),
        ]
    ]

    def random_payload():
        existing = rng.choice(payments)
        updated = {
            **existing,
            **rng.choice(
                [
                    {"vendor_id": random_vendor_id()},
                    {"payment_date": None},
                    {"invoice_id": None},
                ]
            ),
        }
        burst_payment = make_payment(
            f"N{rng.randrange(20)}",
            "V60",
            date(2023, 1, rng.randint(1, 3)),
            random_amount(),
        )
        return rng.choice(
            [
                existing,
                updated,
                updated,
                burst_payment,
                random_payment(maybe_null(f"N{rng.randrange(40)}", 0.2)),
            ]
        )

    delays = [
        timedelta(),
        timedelta(hours=24),
        timedelta(hours=24, microseconds=1),
        timedelta(days=12),
    ]
    payloads = [
        *(random_payload() for _ in range(250)),
        *({**row, "vendor_id": "V97"} for row in payments[-2:]),
    ]
    feed = [
        message(i, payload, rng.randrange(4), rng.choice(delays))
        for i, payload in enumerate(payloads)
    ]
    digests = [
        {
            "id": 3 * i,
            "narrative": maybe_null("text"),
            "provider": maybe_null("local", 0.3),
            "created_at": created_at,
        }
        for i, created_at in enumerate(
            LOADED_AT - timedelta(rng.randrange(4)) for _ in range(12)
        )
    ]
    tables_to_shuffle = {
        "drop_lines": _make_edge_case_drops(),
        "chat_turns": _make_edge_case_chats(),
        "payments": payments,
    }
    return write_tables(
        folder,
        vendor_master=_make_edge_case_vendors(rng),
        purchase_orders=orders,
        invoices=invoices,
        payment_feed=feed + rng.sample(feed, 30),
        digest_log=digests,
        **{
            name: rng.sample(rows, len(rows))
            for name, rows in tables_to_shuffle.items()
        },
    )

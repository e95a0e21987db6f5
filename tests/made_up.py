"""Row and table factories for tests. All values are synthetic, and the malformed text is intentional."""

import math
import hashlib
import random
from collections.abc import Iterable, Mapping
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from patronage.sources.exports import INVOICE_EXPORT
from patronage.sources.local import create_local_dataframe
from patronage.sources.tables import CALL_TYPES, INVOICE_COLUMNS, SCHEMAS, table_path

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}

# U+FF5E sorts before U+1F600 by code point, and after it by UTF-16 code unit.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a ",
    "A",
    "\u00e9",
    "e\u0301",
    "\uff5e",
    "\U0001f600",
    "it's",
    'a "b", c;',
    "b\\",
    "null",
]
EDGE_CASE_QUANTITIES = [
    None,
    "",
    "0",
    "-0",
    "+7",
    " 3 ",
    "-2",
    "49999",
    "50000",
    "-49999",
    "-50000",
    "999999999",
]
EDGE_CASE_QUANTITIES += [
    "1234567890",
    "2.5",
    "1e3",
    "n/a",
    "5\n",
    "\t5",
    "\u0663",
    "+ 1",
    "007",
]
EDGE_CASE_PRICES = [
    None,
    "",
    "0",
    "-1.5",
    "+2.125",
    " 4.10 ",
    "999999999.999",
    "1.2345",
    ".5",
    "5.",
    "2,55",
    "NaN",
    "1\n",
]
EDGE_CASE_DATES = [
    None,
    "",
    "1/1/1970 0:00",
    "31/12/99 23:59",
    "1/1/1900 0:00",
    "29/2/2012 8:00",
    "29/2/2011 8:00",
]
EDGE_CASE_DATES += [
    "14/3/2010 2:30",
    "7/11/2010 1:30",
    " 05/01/11 08:07 ",
    "12/25/2010 8:26",
    "2011-05-10 11:24",
]
EDGE_CASE_DATES += [
    "1/1/2011 24:00",
    "1/1/2011 8:60",
    "1/1/2011 8:5",
    "1/1/2011  8:05",
    "1/1/2111 8:05",
    "0/1/2011 8:05",
]
EDGE_CASE_DATES += [
    "1/1/2011",
    "1/1/2011 8:05:00",
    "1/1/2011 8:05\n",
    "1/1/011 8:05",
    "2011/5/13 8:05",
]
EDGE_CASE_MONTHS = [None, "Aug", "sept", "1"]
MALFORMED_LINES = [
    "",
    "   ",
    'a"b',
    '"open',
    '"a"b',
    ' "a"',
    '"a" ',
    "a\rb",
    "a\nb",
    '"a\nb"',
    '"a\\""',
    '"""',
]

INVOICE_DEFAULTS = {
    "invoice_no": "1",
    "stock_code": "S1",
    "description": "TIN TRAY",
    "quantity": "1",
    "invoice_date": "12/1/2010 8:27",
    "unit_price": "1.00",
    "customer_id": "A",
    "country": "Tarnland",
}
CALL_DEFAULTS = {
    name: 1 if dtype == "int" else "some" for name, dtype in CALL_TYPES.items()
}
BASE_TIMESTAMP = datetime(2012, 1, 1)


def line(**values) -> dict:
    return INVOICE_DEFAULTS | values


def message(message_id: int, **values) -> dict:
    return line(message_id=message_id, sent_at=BASE_TIMESTAMP) | values


def contact(contact_id: int, decision: str | None = "no", **values) -> dict:
    return CALL_DEFAULTS | {"contact_id": contact_id, "decision": decision} | values


def call(contact_id: int, **values) -> dict:
    return (
        CALL_DEFAULTS | {"contact_id": contact_id, "logged_at": BASE_TIMESTAMP} | values
    )


def outcome(
    outcome_id: int, contact_id: int, decision: str | None, days: float = 1
) -> dict:
    decided_at = BASE_TIMESTAMP + timedelta(days=days)
    return {
        "outcome_id": outcome_id,
        "contact_id": contact_id,
        "decided_at": decided_at,
        "decision": decision,
    }


def is_test_key(key: int) -> bool:
    return hashlib.md5(f"42:{key}".encode()).hexdigest() >= "c"


def make_arrow_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    fields = (field.split() for field in SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in fields]),
    )


def make_df(spark: SparkSession, table_name: str, rows: Iterable[Mapping]) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of ``table_name``."""
    return create_local_dataframe(
        spark,
        (row.values() for row in make_arrow_table(table_name, rows).to_pylist()),
        SCHEMAS[table_name],
    )


def write_tables(data_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    """Write ``tables`` to ``data_dir`` as Parquet and return its path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for table_name in SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, ())),
            table_path(str(data_dir), table_name),
        )
    return str(data_dir)


def append_table_file(data_dir: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Append ``rows`` to ``table_name`` in ``data_dir`` as a new Parquet part file."""
    table_dir = Path(table_path(str(data_dir), table_name))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(table_name, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def make_dirty_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate seven small tables with skew (a third of the rows share one key) and all kinds of data quality issues."""
    rng = random.Random(seed)
    lines = [_random_invoice_line(rng) for _ in range(1500)]
    messages = [
        message(message_id, **_random_invoice_line(rng), sent_at=_random_timestamp(rng))
        for message_id in range(-5, 400)
    ]
    contacts = [_random_contact(rng, contact_id) for contact_id in range(-5, 2500)]
    calls = [
        _random_contact(rng, contact_id, "courier")
        | {"logged_at": _random_timestamp(rng)}
        for contact_id in range(2400, 2900)
    ]
    outcomes = [
        outcome(
            outcome_id,
            rng.choice([2450, *rng.sample(range(2300, 3000), 2)]),
            _random_decision(rng),
        )
        | {"decided_at": _random_timestamp(rng)}
        for outcome_id in range(900)
    ]
    invoice_records = [
        [_random_invoice_line(rng)[name] for name in INVOICE_COLUMNS]
        for _ in range(900)
    ]
    contact_records = [
        [row[name] for name in (*CALL_TYPES, "decision")] for row in contacts
    ]
    for index, text in enumerate([" 41 ", "n/a", "95.5", "+3", "2147483648", "9" * 20]):
        contact_records[index][(0, 5, 11, 9, 12, 13)[index]] = text
    return {
        "invoice_lines": _with_duplicates(rng, lines),
        "invoice_feed": _with_duplicates(rng, messages),
        "campaign_contacts": contacts,
        "contact_feed": _with_duplicates(rng, calls),
        "contact_outcomes": _with_duplicates(rng, outcomes),
        "invoice_files": _random_file_lines(
            rng, invoice_records, ",", INVOICE_EXPORT.header
        ),
        "contact_files": _random_file_lines(rng, contact_records, ";", '"age";"job"'),
    }


def _maybe_edge_case(
    rng: random.Random, default, edge_cases: list, probability: float = 0.15
):
    return rng.choice(edge_cases) if rng.random() < probability else default


def _with_duplicates(rng: random.Random, rows: list[dict]) -> list[dict]:
    all_rows = rows + rng.choices(rows, k=len(rows) // 5) + [rows[0]] * 50
    rng.shuffle(all_rows)
    return all_rows


def _random_timestamp(rng: random.Random) -> datetime:
    # Whole-day offsets hit the 30-day boundary exactly, and 2:30 falls in New York's DST gap on 11 March.
    timestamp = BASE_TIMESTAMP + timedelta(
        days=rng.randrange(40, 100), hours=2, minutes=30
    )
    return timestamp + timedelta(microseconds=rng.choice([0, 0, 1, 999_999]))


def _random_invoice_line(rng: random.Random) -> dict:
    date = f"{rng.randint(1, 9)}/{rng.randint(1, 12)}/{rng.choice(['2010', '11'])} 9:0{rng.randint(0, 1)}"
    return {
        "invoice_no": rng.choice([str(rng.randrange(60)), str(rng.randrange(600)), ""]),
        "stock_code": _maybe_edge_case(rng, f"S{rng.randrange(25)}", EDGE_CASE_TEXTS),
        "description": _maybe_edge_case(
            rng, "TIN TRAY", [*EDGE_CASE_TEXTS, 'x"' * 3000]
        ),
        "quantity": _maybe_edge_case(
            rng, str(rng.randint(1, 40)), EDGE_CASE_QUANTITIES
        ),
        "invoice_date": _maybe_edge_case(rng, date, EDGE_CASE_DATES),
        "unit_price": _maybe_edge_case(
            rng, f"{rng.randint(0, 30)}.{rng.randint(0, 99)}", EDGE_CASE_PRICES
        ),
        "customer_id": _maybe_edge_case(
            rng,
            rng.choice(["big", *map(str, rng.sample(range(220), 2))]),
            EDGE_CASE_TEXTS,
        ),
        "country": _maybe_edge_case(
            rng, rng.choice(["Tarnland", "Tarnland", "Belvoria"]), EDGE_CASE_TEXTS
        ),
    }


def _random_decision(rng: random.Random, yes_probability: float = 0.4) -> str | None:
    return _maybe_edge_case(
        rng,
        "yes" if rng.random() < yes_probability else "no",
        [None, "", "YES", "no ", "pending"],
        0.05,
    )


def _random_contact(
    rng: random.Random, contact_id: int, extra_job: str = "never buys"
) -> dict:
    values = {
        "age": rng.randint(0, 118),
        "job": _maybe_edge_case(
            rng, rng.choice(["trades", "clerical", "may", extra_job]), EDGE_CASE_TEXTS
        ),
        "marital": rng.choice(["married", "single"]),
        "education": _maybe_edge_case(rng, "primary", EDGE_CASE_TEXTS[:3], 0.3),
        "in_default": "no",
        "balance": _maybe_edge_case(
            rng, rng.randint(-500, 9000), [None, 2**31 - 1, -(2**31)], 0.01
        ),
        "housing": rng.choice(["yes", "no"]),
        "contact": None,
        "contact_day": _maybe_edge_case(
            rng, rng.randint(1, 31), [None, 0, 32, -(2**31)]
        ),
        "contact_month": _maybe_edge_case(
            rng, rng.choice(["jan", "feb", "sep", "oct", "dec"]), EDGE_CASE_MONTHS
        ),
        "duration": _maybe_edge_case(rng, rng.randint(0, 1200), [None, 749, 750], 0.05),
        "campaign": _maybe_edge_case(rng, rng.randint(1, 5), [None, 0, -1], 0.05),
        "pdays": _maybe_edge_case(rng, -1, [None, 90]),
        "previous": None,
        "poutcome": rng.choice([None, "success", "failure"]),
    }
    yes_probability = 1 / (
        1
        + math.exp(2.5 - (values["duration"] or 0) / 300 + (values["housing"] == "yes"))
    )
    decision = _random_decision(
        rng, 0 if values["job"] == "never buys" else yes_probability
    )
    # ``loan`` duplicates ``housing`` to make the features collinear.
    return contact(contact_id, decision, loan=values["housing"], **values)


def _random_file_lines(
    rng: random.Random, records: list[list], separator: str, header: str
) -> list[dict]:
    def format_field(value) -> str:
        text = "" if value is None else str(value)
        needs_quotes = '"' in text or separator in text or rng.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    csv_lines = []
    for record in records:
        fields = _maybe_edge_case(
            rng,
            record,
            [record[:3], record[:-1], [*record, None], [*record, "x"]],
            0.04,
        )
        csv_lines.append(
            _maybe_edge_case(
                rng,
                separator.join(map(format_field, fields)),
                [*MALFORMED_LINES, separator * 2],
                0.05,
            )
        )
    chunk_size = len(csv_lines) // 3
    files = {
        "a.csv": [header, *csv_lines[:chunk_size]],
        "a again.csv": ["\ufeff" + header.upper(), *csv_lines[:chunk_size]],
        "A.csv": [csv_lines[0], *csv_lines[chunk_size : 2 * chunk_size]],
        "no header.csv": [None, None, *csv_lines[2 * chunk_size :]],
        "only header.csv": [header.replace("k", "\N{KELVIN SIGN}")],
        "two marks.csv": ["\ufeff\ufeff" + header, "", ""],
    }
    if separator == ",":
        files["a.csv"].insert(5, header)
    numbered_lines = [
        (file_name, line_no, text)
        for file_name, lines in files.items()
        for line_no, text in enumerate(lines, 1)
    ]
    rng.shuffle(numbered_lines)
    return [
        {
            "line_id": line_id,
            "file_name": file_name,
            "line_no": line_no,
            "line_text": text,
        }
        for line_id, (file_name, line_no, text) in enumerate(numbered_lines)
        if text is not None
    ]

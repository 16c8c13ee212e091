"""Small synthetic test tables covering edge cases: nulls, ties, duplicates and unusual strings."""

import random
from datetime import date, datetime, timedelta

import pyarrow.parquet as pq

from shelfcast.schema import (
    COUNT_COLUMNS,
    NUMERIC_COLUMNS,
    ORDER_LINE_COLUMNS,
    POLICY_METRICS,
    REQUIRED_COLUMNS,
    TABLE_SCHEMAS,
    TEXT_COLUMNS,
)
from tests.support import make_arrow_table, make_extract_file_rows, make_export_bytes

LATIN_NAMES = [
    "Baker's Tools",
    "",
    "Café Kit",
    "CAFE KIT",
    'É, "s/l" \\ gear',
    "NA",
    " a\r\nb ",
]
NAMES = [
    *LATIN_NAMES,
    "baker's tools",
    "Baker's Tools ",
    "Ａ wide",
    "\U0001f4e6 box",
    "#x=1/y",
]
DATE_TEXTS = [
    "03/09/2025 02:30",
    "11/2/2025 1:30",
    "2/29/2024 23:59",
    "12/31/2019 0:00",
    "2/29/2023 0:00",
    "4/31/2025 8:00",
    "13/1/2025 8:00",
    "0/1/2025 8:00",
    "1/1/0000 8:00",
    "1/1/2025 24:00",
    "1/1/2025 8:60",
    "1/1/2025 8:5",
    "1/1/2025 8:05:00",
    "1/1/25 8:05",
    "1/1/2025",
    " 1/1/2025 8:05",
    "1/1/2025 8:05\n",
    "",
]
NUMBER_TEXTS = [
    *("+2", "4.", ".5", "007", "1e1", "25E-1", " 3\t", "\x0b3\x0c", "-0", "1e-999"),
    *(
        "1d",
        "2f",
        "0x1A",
        "0x1p3",
        "1,299.00",
        "$12.50",
        "NaN",
        "Infinity",
        "-inf",
        "1e999",
    ),
    *(".", "e1", "1e", "+-1", "1.2.3", "1 2", "\xa03", "\x013", " "),
]
PADDED_TEXTS = [" nan ", "NAN", "\xa0\tCrates \x85", "  ", "in  ner", "\x1fkept"]
_STATUSES = ["COMPLETE"] * 6 + ["QUEUED", "CANCELED", "SUSPECTED_FRAUD", "canceled", ""]
_LAST_DAY = date(2025, 12, 31)


def write_tables(folder, records_by_table):
    for table in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table, records_by_table.get(table, [])),
            folder / f"{table}.parquet",
        )
    return str(folder)


def tables(seed=7):
    rng = random.Random(seed)
    lines = [_generate_order_line(rng, index) for index in range(2500)]
    forecasts, actuals = _generate_forecasts_and_actuals(rng)
    return {
        "order_lines": lines + lines[:80],
        "order_extract": [
            {"row_id": n, **_to_raw_record(rng, line, True)}
            for n, line in enumerate(lines)
        ],
        "extract_files": _generate_exports(rng, lines),
        "order_updates": _with_duplicates(
            [_generate_update(rng, index) for index in range(400)]
        ),
        "stock_counts": _with_duplicates([_count(rng, index) for index in range(500)]),
        "saved_policies": _generate_policies(rng),
        "saved_forecasts": forecasts,
        "saved_actuals": actuals,
        "scenario_settings": [
            (1, "95%", 1.645, 1),
            (2, "90%", 1.282, 0.55),
            (3, "99%", 2.326, 2),
        ],
    }


def _generate_order_line(rng, index):
    order_date = _LAST_DAY - timedelta(days=int(500 * rng.random() ** 2))
    line = {name: rng.randint(-4, 40) / 4 for name in NUMERIC_COLUMNS} | {
        "order_item_id": index // 2,
        "order_id": index // 3,
        "site_id": rng.choice([1, 1, 1, 2, 3, 4]),
        "order_date_dateorders": "{0.month}/{0.day}/{0.year} 9:0{1}".format(
            order_date, index % 3
        ),
        "order_status": rng.choice(_STATUSES),
        "category_name": rng.choices(
            NAMES, [0.55**rank for rank in range(len(NAMES))]
        )[0],
        "department_name": rng.choice(["Galley", ""]),
        "product_name": rng.choice(
            [*NAMES[:5], "x" * 400, f"rare {rng.randrange(90)}"]
        ),
        "market": rng.choice(["North", "South", ""]),
        "order_country": "Tirmévia",
        "customer_country": "Wendrak",
        "shipping_mode": rng.choice(["Road", "road", "Air/Sea", ""]),
        "days_for_shipping_real": rng.choice([0, 0.5, 2, 3, 3, 9]),
        "days_for_shipment_scheduled": rng.choice([0, 3]),
        "order_item_quantity": rng.choices(
            [0, 0.5, 1, 2, 30, 400], [3, 3, 9, 9, 0.5, 0.1]
        )[0],
        "order_profit_per_order": rng.choice([-2, 0, 2]),
        "order_note": rng.choice([None, "", 'say "hi",\nthen C:\\', "é" * 5000]),
    }
    if rng.random() < 0.05:
        line["order_date_dateorders"] = rng.choice(DATE_TEXTS)
    return {
        name: None if rng.random() < 0.03 else value for name, value in line.items()
    }


def _to_raw_record(rng, line, corrupt=False):
    raw = {name: None if value is None else str(value) for name, value in line.items()}
    if rng.random() < 0.3:
        raw[rng.choice(NUMERIC_COLUMNS)] = rng.choice(NUMBER_TEXTS)
        raw[rng.choice(TEXT_COLUMNS)] = rng.choice(PADDED_TEXTS)
    if corrupt and rng.random() < 0.05:
        raw |= dict.fromkeys(rng.sample(COUNT_COLUMNS[1:], rng.randint(1, 2)), " -1.5")
    return raw


def _generate_exports(rng, lines):
    records = [
        _to_raw_record(rng, line)
        for line in lines[:900]
        if line["category_name"] in LATIN_NAMES
    ]
    sample = records[:5]
    shuffled_columns = rng.sample(ORDER_LINE_COLUMNS, len(ORDER_LINE_COLUMNS))
    negative_record = {
        "days_for_shipping_real": "-1",
        "days_for_shipment_scheduled": "-1",
    }
    file_rows = make_extract_file_rows(
        make_export_bytes(records[:500], ORDER_LINE_COLUMNS),
        make_export_bytes(
            records[500:], [*shuffled_columns, "größe, (cm)", "%"], "\r\n"
        ),
        b"\n\r\n"
        + make_export_bytes(sample).replace(b"\n", b"\n\n")
        + b'"2","NA"\n""\n \n3',
        make_export_bytes(sample + sample),
        make_export_bytes(sample + sample),
        make_export_bytes([]),
        b"",
        b"\r\n",
        make_export_bytes(sample, REQUIRED_COLUMNS[2:]),
        make_export_bytes(sample, [*REQUIRED_COLUMNS, "sales$", "b", ' "b"\n']),
        make_export_bytes(sample, [*REQUIRED_COLUMNS, "", "?"]),
        make_export_bytes([*sample, negative_record, negative_record]),
    )
    return [{**file_row, "received_at": datetime(2026, 1, 1)} for file_row in file_rows]


def _generate_update(rng, update_id):
    is_delete = rng.random() < 0.2
    return {
        **({} if is_delete else _generate_order_line(rng, update_id)),
        "update_id": update_id,
        "order_item_id": rng.choice([3, rng.randrange(1200, 1300)]),
        "change_type": "delete" if is_delete else "upsert",
        "changed_at": datetime(2026, 1, rng.randint(1, 3)),
        "received_at": datetime(2026, 1, rng.randint(3, 9), rng.choice([0, 23]), 59),
    }


def _count(rng, count_id):
    # Count timestamps fall on, just before and just after order timestamps to test the boundaries.
    offset = timedelta(
        days=rng.randrange(25), seconds=rng.choice([0, 0, 1e-6, 60, 61, 7200])
    )
    counted_at = datetime(2025, 12, 1, 9) + offset
    site = rng.choice([1, 1, 2, 5])
    category = rng.choice([None, NAMES[0], *NAMES[:4]])
    return (
        count_id,
        site,
        category,
        counted_at,
        counted_at,
        rng.choice([None, -2, 0, 2.5, 9, 40]),
    )


def _generate_policies(rng):
    saved_at_by_site = {
        1: datetime(2025, 11, 2, 1, 30),
        2: datetime(2025, 12, 25),
        6: datetime(2026, 2, 1),
    }
    policies = []
    for site, saved_at in saved_at_by_site.items():
        for index, name in enumerate(
            rng.sample(NAMES, len(NAMES)) if site < 6 else ["Unsold"]
        ):
            metrics = {
                metric: rng.choice([0, 2.5, 2.5, 9, 1234.56])
                for metric in POLICY_METRICS
            }
            if site == 2:
                metrics["std_lead_time"] = None
            key = {"site_id": site, "category_name": name}
            policies.append(
                {**key, "saved_at": saved_at, "line_no": index // 2, **metrics}
            )
    return policies


def _generate_forecasts_and_actuals(rng):
    forecasts = []
    actuals = [(7, _LAST_DAY, 1.0, "Unsold")]
    for site in (1, 2, 3):
        saved_at = datetime(2025, 11, site, 1, 30)
        for index, name in enumerate(NAMES[:7]):
            days = sorted(
                _LAST_DAY - timedelta(days=offset)
                for offset in rng.sample(range(90), 70)
            )
            for ds in days:
                yhat = rng.choice([-3, -1, 0.5, 2])
                forecasts.append(
                    (site, saved_at, index // 2, ds, yhat, yhat - 1, yhat + 1, name)
                )
            if site > 1 and index != 2:
                history_dates = {*days[: rng.choice([10, 50, 70])], date(2025, 1, 1)}
                actuals += [
                    (site, ds, rng.choice([1, 3]), name) for ds in sorted(history_dates)
                ]
    return forecasts, actuals


def _with_duplicates(records):
    return records + records[::7]

"""A small data folder full of edge cases. Every row and file here is made up for the tests."""

import csv
import io
import math
import random
from datetime import date, datetime

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from mikomi.schema import (
    CATEGORY_SCHEMA,
    RAW_FILE_SCHEMA,
    SHOP_REPORT_SCHEMA,
    SHOP_SCHEMA,
    header_name,
)

NAN = float("nan")
SCHEMAS = {
    "shop_months": SHOP_SCHEMA,
    "category_months": CATEGORY_SCHEMA,
    "shop_files": RAW_FILE_SCHEMA,
    "category_files": RAW_FILE_SCHEMA,
    "shop_reports": SHOP_REPORT_SCHEMA,
}
OPENING_DATES = [
    *(
        "2010-03-05",
        "2010/3/5",
        "2031-1-1",
        "2010-3/5",
        "2010-02-30",
        "1677-12-31",
        "2262-01-01",
    ),
    *(
        "",
        " 2010-03-05",
        "2010-03-05\n",
        "２０１０-03-05",
        "2010年3月5日",
        "2010-03",
        None,
    ),
]
EDGE_CASE_NAMES = [
    "",
    " ",
    "Bar",
    "BAR",
    "Bar ",
    "串/焼き",
    "a=b%20",
    'say "hi",\nok',
    "007",
    "長" * 200,
]


def make_shop_row(shop, month, amount, **overrides):
    """A complete shop row for the month that lies ``month`` months after January 2019."""
    listing = {
        "sales_year": 2019 + month // 12,
        "sales_month": month % 12 + 1,
        "sakaya_cd": "01",
        "sakaya_dealer_cd": shop,
        "city": "Midori",
        "cuisine_cat_1": "和食",
        "avg_monthly_population": 30000.0 + 997 * (month * 7 % 11),
        "rating_cnt": 10.0 + month,
        "rating_score": 3.1,
        "dinner_info": "営業",
        "phone_num": "000-0000",
        "num_seats": 20.0,
        "max_num_people_for_reservation": 8.0,
        "reservation_possibility_info": "予約可",
        "opening_date": "2010-03-05",
        "target_amount": amount,
    }
    return dict.fromkeys(SHOP_SCHEMA.names) | listing | overrides


def make_category_row(category, month, amount, **overrides):
    """A complete category row for the month that lies ``month`` months after January 2019."""
    year = 2019 + month // 12
    calendar_month = month % 12 + 1
    values = (year, calendar_month, category, 4e4, 3.5, 20, 30, "North", amount)
    return (
        dict(zip(CATEGORY_SCHEMA.names, (*values, date(year, calendar_month, 1))))
        | overrides
    )


def make_report(report_id, day, shop, month, amount, wholesaler="01"):
    """A report received late on a day of March 2025."""
    received = datetime(2025, 3, day, 23, 59, 59)
    values = (
        report_id,
        received,
        wholesaler,
        shop,
        2019 + month // 12,
        month % 12 + 1,
        amount,
    )
    return dict(zip(SHOP_REPORT_SCHEMA.names, values))


def csv_text(rows, columns, line_end="\n", quoting=csv.QUOTE_MINIMAL):
    """``rows`` as a CSV file with the senders' header names."""
    text = io.StringIO()
    writer = csv.writer(text, lineterminator=line_end, quoting=quoting)
    writer.writerow(map(header_name, columns))
    writer.writerows([row.get(column) for column in columns] for row in rows)
    return text.getvalue()


def seasonal_amount(month, level=1e5):
    """A growing amount with a yearly wave."""
    return level * (1 + month / 60) * (1 + 0.3 * math.sin(2 * math.pi * month / 12))


def shop_rows():
    rng = random.Random(1)

    def noisy(month, level=1e5):
        return round(seasonal_amount(month, level) * rng.gauss(1, 0.05)) + 0.5

    rows = [make_shop_row("steady", m, noisy(m)) for m in range(48)]
    rows += [
        make_shop_row("gaps", m, noisy(m))
        for m in range(48)
        if m % 9 != 4 and not 30 < m < 34
    ]
    rows += [
        make_shop_row("15 months", m, noisy(m), cuisine_cat_1="short")
        for m in range(15)
    ]
    rows += [
        make_shop_row("16 months", m, noisy(m), cuisine_cat_1="enough")
        for m in range(16)
    ]
    rows += [
        make_shop_row("constant", m, 70000.0, cuisine_cat_1="flat")
        for m in range(10, 48)
    ]
    rows += [make_shop_row("zeros", m, 0.0, cuisine_cat_1="nothing") for m in range(20)]
    rows += [
        make_shop_row("refunds", m, -noisy(m), cuisine_cat_1="negative")
        for m in range(20)
    ]
    rows += [
        make_shop_row("no amounts", m, [None, NAN][m % 2], cuisine_cat_1="void")
        for m in range(18)
    ]
    spike = [1e13 if m == 9 else noisy(m) for m in range(24)]
    rows += [
        make_shop_row("spike", m, amount, cuisine_cat_1="x")
        for m, amount in enumerate(spike)
    ]
    rows += [
        make_shop_row("fades", m, noisy(m) if 2 < m < 20 else None) for m in range(24)
    ]
    rows += [make_shop_row("one month", 47, 2.5, cuisine_cat_1="new", city="Shin")]
    rows += [
        make_shop_row("two months", m, 3.5 * m, cuisine_cat_1="newish")
        for m in (46, 47)
    ]
    rows += [make_shop_row(None, m, noisy(m)) for m in range(5)]
    rows += [
        make_shop_row("unlisted", m, noisy(m), cuisine_cat_1=None, city=None)
        for m in range(48)
    ]
    no_party = {"max_num_people_for_reservation": NAN}
    rows += [make_shop_row("no party", m, noisy(m), **no_party) for m in range(30)]
    rows += [
        make_shop_row("signed zero", 0, 1.0, latitude=zero)
        for zero in (0.0, -0.0, NAN, None)
    ]
    for name in EDGE_CASE_NAMES:
        rows += [
            make_shop_row(name, m, noisy(m), cuisine_cat_1=name, city=name)
            for m in range(30, 48)
        ]
    for month in range(48):
        for _ in range(8):
            seats = rng.choice([10.0, 25.0, 60.0])
            outlet = {
                "city": rng.choice(["Midori", "Aoba", "AOBA", "Aoba.1", None]),
                "cuisine_cat_1": rng.choice(["和食", "Bar", None]),
                "avg_monthly_population": rng.choice(
                    [rng.uniform(1e4, 9e4)] * 5 + [NAN, None]
                ),
                "rating_score": rng.choice([2.9, 3.3, 4.1, None]),
                "num_seats": seats,
                "max_num_people_for_reservation": rng.choice([4.0, 12.0, None]),
                "opening_date": rng.choice(OPENING_DATES),
                "dinner_info": rng.choice(["営業（夜）", " 営業", "休業", "", None]),
                "lunch_info": rng.choice(["営業", None]),
                "home_page_url": rng.choice(["https://shop.example/", " ", "", None]),
                "phone_num": rng.choice(["000-0000", "000－0000", "0000000", None]),
                "reservation_possibility_info": rng.choice(
                    ["予約可", "予約不可", "完全予約制", None]
                ),
            }
            rows.append(
                make_shop_row("chain", month, noisy(month, 4e4 + 900 * seats), **outlet)
            )
    rows += rng.sample(
        [row for row in rows if row["sakaya_dealer_cd"] in ("chain", "gaps")], 25
    )
    rng.shuffle(rows)
    return rows


def make_category_rows():
    rng = random.Random(2)
    rows = [
        make_category_row(
            category,
            month,
            rng.choice(
                [seasonal_amount(month) * rng.gauss(1, 0.2)] * 9
                + [None, NAN, -rng.random()]
            ),
            avg_monthly_population=rng.choice(
                [rng.gauss(5e4, 1e4)] * 9 + [NAN, -7.0, 4e5]
            ),
            rating_score=rng.choice([rng.gauss(3.5, 0.9)] * 9 + [None, 0.0]),
            rating_cnt=rng.choice([rng.randrange(-3, 90), None]),
            num_seats=rng.choice([20, 30, 30, 40, 400]),
            nearest_station_info=rng.choice(
                [f"Stop {rng.randrange(14)}"] * 9 + ["", None]
            ),
        )
        for category in ["Grill"] * 4 + ["GRILL", "", 'a,"b"', None]
        for month in range(40)
        if category != "GRILL" or month // 12 != 1
    ]
    rows += [make_category_row("copies", 3, 0.5)] * 600 + [
        make_category_row("copies", 4, 1.5)
    ] * 300
    rows += [make_category_row("zeros", month, 0.0) for month in (0, 12, 13)]
    rows += [make_category_row("no amounts", month, NAN) for month in (0, 1)]
    rows += [make_category_row("single", 5, 2.5), make_category_row("single", 9, None)]
    return rows


def shop_files(rows):
    """Made-up deliveries, several of them corrupted on purpose."""
    columns = SHOP_SCHEMA.names
    good = make_shop_row("0001", 0, 1.0)
    faults = [
        {"sales_year": text}
        for text in ("1677", "+2019", "02019", "２０１９", "", "2019.0")
    ]
    faults += [
        {"sales_month": text} for text in ("0", "13", "01", " 1", "NA", "9" * 30)
    ]
    numbers = (
        "1,000",
        "5円",
        " 5",
        "5\n",
        "1e999",
        "inf",
        "nan",
        "0x10",
        "5d",
        "１",
        ".",
        "1e",
    )
    faults += [
        {"target_amount": text}
        for text in (*numbers, "+5.", "-.5", "1E-3", "N/A", "NULL")
    ]
    texts = (
        '"',
        '""',
        ",",
        "a\r\nb",
        "a\n\nb",
        " padded ",
        "NaN",
        "na",
        "\ufeff",
        'x"y' * 9000,
    )
    faults += [{"business_hours_info": text} for text in texts]
    header, record = csv_text([good], columns).splitlines()
    plain = csv_text(rows[:300], columns)
    return [
        plain,
        "\ufeff" + csv_text(rows[300:600], columns[::-1], "\r\n").removesuffix("\r\n"),
        "\ufeff\n\r\n"
        + csv_text(rows[600:], ["memo", *columns], quoting=csv.QUOTE_ALL),
        csv_text([good | fault for fault in faults], columns),
        "\n\n".join(
            [header, record, record + ",", record.rsplit(",", 1)[0], '""', " ", record]
        ),
        csv_text([good] * 2500, columns),
        csv_text([good] * 1200, columns[2:]),
        f"{header.lower()}\n{record}\n",
        header,
        "",
        "",
        "\ufeff",
        plain,
    ]


def category_files(rows):
    """Made-up deliveries, several of them corrupted on purpose."""
    columns = CATEGORY_SCHEMA.names
    good = make_category_row("Grill", 0, 1.0)
    rows = [
        {name: "NaN" if value is NAN else value for name, value in row.items()}
        for row in rows
    ]
    faults = [
        {"sales_date": text}
        for text in ("2019-1-1", "2019-02-30", "1677-01-01", "", "NA")
    ]
    faults += [
        {"num_seats": text} for text in ("2147483648", "-2147483648", "+7", "7.0", "7 ")
    ]
    faults += [{"rating_score": "3,5"}, {"sales_month": "13"}, dict.fromkeys(columns)]
    return [
        csv_text(rows[:200], columns),
        "\ufeff" + csv_text(rows[200:], ["memo", *columns[::-1]], "\r\n"),
        *(csv_text([good, good | fault], columns) for fault in faults),
        csv_text([good], columns) + "1,2\n",
        csv_text([good], columns[1:]),
        csv_text([], columns),
        "",
    ]


def reports():
    return [
        make_report(7, 2, "steady", 48, 150000.0),
        make_report(3, 9, "steady", 48, 160000.0),
        make_report(3, 9, "steady", 48, 160000.0),
        make_report(4, 9, "steady", 49, 1e15),
        make_report(5, 9, "steady", 49, 170000.0),
        make_report(6, 20, "steady", 49, NAN),
        make_report(8, 1, "gaps", 32, 0.0),
        make_report(9, 1, "gaps", 2, 5.0, wholesaler=None),
        make_report(10, 1, "constant", 40, 70000.004),
        make_report(11, 3, "one month", 74, 4.0, wholesaler="02"),
        make_report(12, 3, "newcomer", 73, 1.0),
        make_report(13, 4, "newcomer", 75, 2.0),
        make_report(14, 4, "loner", 72, 2.0),
        make_report(15, 4, None, 72, 2.0),
        make_report(16, 4, "silent", 72, None),
        make_report(7, 2, "steady", 48, 150000.0),
    ]


def make_tables():
    """The rows of every table, by name."""
    shops = shop_rows()
    categories = make_category_rows()
    written = [
        {name: "NaN" if v is NAN else v for name, v in row.items()} for row in shops
    ]

    def archive(texts):
        return [
            {"file_id": number, "csv_text": text}
            for number, text in enumerate(texts, start=1)
        ]

    return {
        "shop_months": shops,
        "category_months": categories,
        "shop_files": archive(shop_files(written)),
        "category_files": archive(category_files(categories)),
        "shop_reports": reports(),
    }


def to_arrow_table(rows, schema):
    """Rows given as dicts in an Arrow table of a Spark schema."""
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def write_tables(folder, rows_by_table):
    """Make ``folder`` a data folder; tables that are not given are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            to_arrow_table(rows_by_table.get(name, []), schema),
            folder / f"{name}.parquet",
        )
    return str(folder)

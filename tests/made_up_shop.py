"""Test data directory builders. All rows, including the malformed lines, are synthetic."""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ordercast.sources.schemas import (
    ACTION_SCHEMA,
    COMMENT_SCHEMA,
    ORDER,
    TABLE_SCHEMAS,
)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}

INT_MAX = 2**31 - 1
SKEWED_USER_ID = 5_000_000_001
NAN, INF = float("nan"), float("inf")


def to_arrow(table_name, rows):
    """Build an Arrow table from rows in schema order. Dates and timestamps may be ISO strings."""
    columns = {}
    for index, (column, dtype) in enumerate(TABLE_SCHEMAS[table_name].items()):
        values = [row[index] for row in rows]
        if dtype in ("date", "timestamp_ntz"):
            values = pa.array([v and str(v) for v in values], pa.string()).cast(
                _ARROW_TYPES[dtype]
            )
        columns[column] = pa.array(values, _ARROW_TYPES[dtype])
    return pa.table(columns)


def write(data_dir, **tables):
    """Write all tables to a data directory as Parquet. Omitted tables are written empty."""
    Path(data_dir).mkdir(parents=True, exist_ok=True)
    for name in TABLE_SCHEMAS:
        pq.write_table(
            to_arrow(name, tables.get(name, [])), f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


def generate_edge_case_tables(seed=7):
    """Generate rows for all nine tables, covering the edge cases the jobs must handle."""
    rng = random.Random(seed)
    profile_ids = [
        SKEWED_USER_ID,
        0,
        -4,
        2**63 - 1,
        *range(5_000_000_010, 5_000_000_130),
    ]
    active_ids = [*profile_ids[:-15], 77, 78, -(2**63)]
    boundary_dates = [
        date(2016, 5, 1) + timedelta(days=day)
        for day in range(-1, 400)
        if any(
            (date(2016, 5, 1) + timedelta(days=day + offset)).day == 1
            for offset in (-1, 0, 1)
        )
    ] + [
        end - timedelta(days=window_days + offset)
        for end in (date(2017, 4, 1), date(2017, 5, 1))
        for window_days in (1, 3, 7, 15, 30, 60, 90)
        for offset in (0, 1)
    ]

    def sample_value(typical, *edge_cases):
        return (
            rng.choice([None, *edge_cases])
            if rng.random() < 0.15
            else rng.choice(typical)
        )

    def random_user_id():
        return SKEWED_USER_ID if rng.random() < 1 / 3 else sample_value(active_ids)

    def random_date():
        uniform_date = date(2016, 5, 1) + timedelta(days=rng.randrange(406))
        return sample_value(
            [uniform_date, rng.choice(boundary_dates)],
            date(1970, 1, 1),
            date(2017, 3, 12),
        )

    def random_timestamp():
        event_date = random_date()
        return event_date and datetime.combine(
            event_date, rng.choice([time.min, time.max, time(2, 30)])
        )

    def random_loaded_at(event_date):
        start = datetime.combine(
            event_date or date(2017, 4, 1), rng.choice([time.min, time(2, 30)])
        )
        return start + timedelta(days=rng.choice([-1, 0, 1, 1, 1, 2, 7, 8, 40]))

    def add_duplicates(rows):
        rows = rows + rng.sample(rows, len(rows) // 8) + [rows[0]] * 3
        return rng.sample(rows, len(rows))

    def generate_facts(count, row_factory, date_index):
        rows = [row_factory() for _ in range(count)]
        redelivered = rng.sample(rows, count // 10)
        return add_duplicates(
            [(*row, random_loaded_at(row[date_index])) for row in rows + redelivered]
        )

    def random_sku_id():
        return sample_value(range(1, 9), 99, -1)

    def random_quantity():
        return sample_value([1, 1, 2, 3, 8], 0, 0, -1, -3, 40)

    def make_action():
        return (
            random_user_id(),
            random_sku_id(),
            random_date(),
            random_quantity(),
            sample_value([1, 1, 1, 2, 2, 3, 4], 0, 9, -2),
        )

    def make_order():
        return (
            random_user_id(),
            random_sku_id(),
            rng.randrange(-2, 300),
            random_date(),
            sample_value(range(4), -7, INT_MAX),
            random_quantity(),
        )

    def make_comment():
        return (
            random_user_id(),
            random_timestamp(),
            sample_value(range(320)),
            sample_value([1, 2, 3], -1, 0, 4, -5),
        )

    overflow_actions = [
        (SKEWED_USER_ID, 1, "2017-02-10", INT_MAX, t, "2017-02-11 02:00:00")
        for t in (1, 1, 2)
    ]
    null_area_orders = [
        (profile_ids[-1], 1, 500, "2017-02-03", None, None, "2017-02-04 02:00:00")
    ]
    ages = [1, 2, 15, 16, 25, 26, 35, 36, 45, 46, 55, 56]
    profiles = [
        (
            u,
            sample_value(ages, 0, -1, 999, INT_MAX),
            sample_value(range(3), 7),
            sample_value(range(1, 6), 0, -1),
        )
        for u in profile_ids
    ]
    submission_lengths = {1: 400, 2: 60, 3: 7, 4: 1, -5: 12}
    first_day = date(2017, 2, 1)
    tied_probs = [0.0, 0.05, 0.15, 0.35, 0.5, 0.95, 1.0]
    return {
        "user_profiles": add_duplicates(profiles),
        "user_actions": generate_facts(3000, make_action, 2) + overflow_actions,
        "user_orders": generate_facts(900, make_order, 3) + null_area_orders,
        "user_comments": generate_facts(600, make_comment, 1),
        "sku_catalog": [
            (sku_id, rng.choice([10, 11, 12, None]), price, "made up")
            for sku_id, price in enumerate(
                [9.5, 20.0, None, NAN, 0.0, 3.25, 1e6, 7.0], start=1
            )
        ],
        "outside_scores": add_duplicates(
            [
                (
                    u,
                    model,
                    sample_value([*tied_probs, rng.random()], NAN, -0.1, 1.5, INF),
                    sample_value(
                        [0.4, 2.7, -2.7, 12.0, 45.5], NAN, 1e6, 1e6 + 0.5, -INF
                    ),
                )
                for model, size in {
                    "a": 110,
                    "A": 40,
                    "a ": 7,
                    "x/y=z": 1,
                    "": 3,
                }.items()
                for u in rng.sample(active_ids, size)
            ]
            + [(0, "unusable", NAN, 1.0)]
        ),
        "submissions": [
            (
                list_id,
                pos,
                random_user_id(),
                sample_value([first_day + timedelta(days=d) for d in range(-1, 30)]),
            )
            for list_id, length in submission_lengths.items()
            for pos in rng.sample(range(-5, 200_000), length)
        ]
        + [(6, pos, u, None) for pos, u in enumerate(profile_ids[:9], start=1)]
        + [
            (list_id, pos, u, first_day)
            for list_id in (7, 8)
            for pos, u in enumerate(profile_ids[:20])
        ],
        "export_lines": _generate_export_lines(
            rng, {"action": make_action, "order": make_order, "comment": make_comment}
        ),
        "profile_export_lines": _generate_profile_lines(rng, profiles),
    }


_MALFORMED_FIELDS = (
    *("", " ", '""', "NULL", "1.5", "+7", "007", "-0", "1e3", "0x10"),
    *("１２", "1 2", "\t3", "5.", "-"),
    *("2147483648", "-2147483648", "9223372036854775808", "9" * 400, "error; " * 1500),
    *("2017-02-30", "2017/02/03", "2017-2-3", "2016-02-29", "0000-01-01", "1500-06-01"),
    *(
        "2017-03-12 02:30:00",
        "2017-02-03 24:00:00",
        "2017-02-03T10:00:00",
        "2017-02-03 10:00",
    ),
    *(
        '" 12 "',
        ' "12" ',
        '"1,2"',
        '"say ""hi"", twice"',
        '"' + 'a""' * 4000 + '"',
        "\\",
    ),
)


def _generate_csv_line(rng, fields, header):
    fields = list(fields)
    if rng.random() < 0.4:
        fields[rng.randrange(len(fields))] = rng.choice(_MALFORMED_FIELDS)
    line = ",".join(fields)
    truncated = ",".join(fields[:2])
    padded = " , ".join(fields)
    malformed_lines = ["", "   ", header, truncated, line + ",", line + ",x", padded]
    return rng.choice(malformed_lines) if rng.random() < 0.2 else line


def _generate_export_lines(rng, row_factories):
    feed_columns = {
        "action": list(ACTION_SCHEMA),
        "order": list(ORDER),
        "comment": list(COMMENT_SCHEMA),
    }
    file_specs = [
        (feed, columns, quote)
        for feed, columns in feed_columns.items()
        for quote in ("", '"')
    ]
    file_specs += [
        ("order", ["channel", *reversed(ORDER)], ""),
        (
            "order",
            ["o_id", "user_id", "O_AREA", "o_date", "user_id", "", "o_sku_num"],
            '"',
        ),
    ]
    rows = []
    for file_id, (feed, columns, quote) in enumerate(file_specs):
        header = ",".join(quote + name + quote for name in columns)
        lines = [header]
        for _ in range(150):
            values = dict(zip(feed_columns[feed], row_factories[feed](), strict=True))
            fields = [
                "" if values.get(name) is None else str(values[name])[:19]
                for name in columns
            ]
            lines.append(
                _generate_csv_line(
                    rng, [quote + field + quote for field in fields], header
                )
            )
        line_ending = "\r" if file_id % 3 == 0 else ""
        name = f"{feed}_{file_id}.csv"
        rows += [
            (file_id, name, n, feed, text + line_ending)
            for n, text in enumerate(lines, start=1)
        ]
    edge_case_files = {
        (20, "order"): {2: "1,2,3,2017-02-03,4,5"},
        (21, "order"): {1: " \r", 2: "1"},
        (22, "action"): {1: "only,a,header"},
        (23, "Action"): {
            1: "i,b,d,day,at,none,mixed",
            2: "-2147483648,2147483648,1.5,2016-02-29,2017-03-12 02:30:00,,2017-01-01",
            3: f"+7,1,{'9' * 30},2017-01-01,2017-01-01 23:59:59, ,2017-01-01 00:00:00,surplus",
            4: "i,b,d,day,at,none,mixed\r",
        },
    }
    return rows + [
        (file_id, f"{feed}_{file_id}.csv", line_no, feed, text)
        for (file_id, feed), lines in edge_case_files.items()
        for line_no, text in lines.items()
    ]


def _generate_profile_lines(rng, profiles):
    header = "user_id,age,sex,user_lv_cd,nickname"
    nicknames = ["", "小明", '"小明, ""阿明"""', "乗", '"乗"']
    nicknames += [" Ab 丂 ", "　字　", "名" * 2000]
    lines = [header.encode()]
    for profile in profiles + profiles[:5]:
        fields = ["" if value is None else str(value) for value in profile]
        line = _generate_csv_line(rng, [*fields, rng.choice(nicknames)], header).encode(
            "gbk"
        )
        lines.append(
            line + rng.choice([b""] * 12 + [b"\r", b"\xff\xff", b"\x81", b"\x80"])
        )
    return [
        (50, "profile_50.csv", line_no, line)
        for line_no, line in enumerate(lines, start=1)
    ]

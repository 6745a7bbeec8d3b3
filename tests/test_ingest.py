"""Test raw CSV ingestion against a line-by-line reference parser built on Python's csv module."""

import csv
import re
from collections import Counter, defaultdict
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from ordercast.operators.raw_csv import parse_gbk_lines
from ordercast.periods import REPORT_MONTH
from ordercast.plans import exports, exports_sql, ingest
from ordercast.session import settings
from ordercast.sources.raw_lines import number_lines, read_feed_lines
from ordercast.sources.schemas import (
    ACTION_SCHEMA,
    COMMENT_SCHEMA,
    EXPORTED_PROFILE_SCHEMA,
    ORDER,
    TABLE_SCHEMAS,
    to_ddl,
)
from ordercast.streaming.feeds import stream_comment_csv_ingest
from tests import made_up_shop
from tests.helpers import (
    assert_rows_equal,
    assert_tables_equal,
    read_csv_files,
    simulate_partial_write,
    get_physical_plan,
    collect_sorted_rows,
    run_sql,
)

SCHEMAS = {
    "action": ACTION_SCHEMA,
    "order": ORDER,
    "comment": COMMENT_SCHEMA,
    "profile": EXPORTED_PROFILE_SCHEMA,
}
JOBS = {
    "action": (ingest.action_csv_ingest, "actions"),
    "order": (ingest.order_csv_ingest, "orders"),
    "comment": (stream_comment_csv_ingest, "streams/comments"),
    "profile": (ingest.profile_gbk_ingest, "profiles"),
}


def raw_lines(data_dir, feed):
    """Return the feed's lines as text (bytes for profiles), keyed by file ID and line number."""
    table = "profile_export_lines" if feed == "profile" else "export_lines"
    return {
        (row["file_id"], row["line_no"]): row.get("line_text", row.get("line_bytes"))
        for row in pq.read_table(f"{data_dir}/{table}.parquet").to_pylist()
        if row.get("feed", feed) == feed
    }


def parse_value(text, data_type):
    if data_type == "string":
        return text or None
    if data_type.endswith("int"):
        limit = 2**63 if data_type == "bigint" else 2**31
        is_integer = re.fullmatch("[+-]?[0-9]+", text) and -limit <= int(text) < limit
        return int(text) if is_integer else None
    try:
        value = (date if data_type == "date" else datetime).fromisoformat(text)
    except ValueError:
        return None
    return value if str(value) == text else None


def split(line):
    text = (
        (line.decode("gbk") if isinstance(line, bytes) else line)
        .removesuffix("\r")
        .strip(" ")
    )
    return [
        field.strip(" ") for field in next(csv.reader([text], skipinitialspace=True))
    ]


def parse_expected_rows(data_dir, feed):
    schema = SCHEMAS[feed]
    lines = raw_lines(data_dir, feed)
    rows = []
    for (file_id, line_no), line in sorted(lines.items()):
        try:
            fields = split(line)
        except UnicodeDecodeError:
            rows.append((file_id, line_no, *[None] * len(schema), True))
            continue
        if line_no == 1 or not fields:
            continue
        columns = (
            split(lines.get((file_id, 1), "")) if feed == "order" else list(schema)
        )
        raw_values = dict(reversed(list(zip(columns, fields, strict=False))))
        values = {
            name: parse_value(raw_values.get(name, ""), data_type)
            for name, data_type in schema.items()
        }
        has_parse_error = any(
            raw_values.get(name) and value is None for name, value in values.items()
        )
        rows.append(
            (
                file_id,
                line_no,
                *values.values(),
                len(fields) != len(columns) or has_parse_error,
            )
        )
    return rows


@pytest.mark.parametrize("data", ["awkward_dir", "medium_dir"])
@pytest.mark.parametrize("feed", JOBS)
def test_parses_rows_and_quarantines_malformed_lines(spark, request, out, feed, data):
    data_dir, (job, subdir) = request.getfixturevalue(data), JOBS[feed]
    expected = parse_expected_rows(data_dir, feed)
    assert collect_sorted_rows(job(spark, data_dir, out)) == expected

    lines = raw_lines(data_dir, feed)
    quarantine_df = spark.read.parquet(f"{out}/{subdir}/quarantine")
    assert collect_sorted_rows(
        quarantine_df.select("file_id", "line_no", "raw_line")
    ) == [(*row[:2], lines[row[:2]]) for row in expected if row[-1]]


def test_gbk_byte_pair_decoding_matches_python(spark):
    # Synthetic byte pairs, many of which are not valid GBK.
    byte_pairs = [
        bytes([lead, trail])
        for lead in range(0x80, 0x100)
        for trail in range(0x30, 0x100)
    ]
    lines = made_up_shop.to_arrow(
        "profile_export_lines",
        [(1, "f", n, pair) for n, pair in enumerate(byte_pairs, start=2)],
    )
    lines = spark.createDataFrame(lines, to_ddl(TABLE_SCHEMAS["profile_export_lines"]))
    parsed_df = parse_gbk_lines(lines, {"nickname": "string"}).select(
        "line_no", "nickname"
    )

    def decode(pair):
        try:
            return pair.decode("gbk")
        except UnicodeDecodeError:
            return None

    decoded = zip(byte_pairs, collect_sorted_rows(parsed_df), strict=True)
    assert [(pair, text) for pair, (_, text) in decoded if text != decode(pair)] == []
    assert spark.conf.get("spark.sql.legacy.javaCharsets") == "false"


def test_incremental_ingest_is_idempotent_after_partial_write(
    spark, awkward_dir, tmp_path, out
):
    lines = made_up_shop.generate_edge_case_tables()["export_lines"]
    first_file_lines = [line for line in lines if line[0] == 0]
    first_file_dir = made_up_shop.write(
        tmp_path / "first", export_lines=first_file_lines
    )
    expected = parse_expected_rows(awkward_dir, "action")

    assert (
        0 < ingest.action_csv_ingest(spark, first_file_dir, out).count() < len(expected)
    )
    assert (
        collect_sorted_rows(ingest.action_csv_ingest(spark, awkward_dir, out))
        == expected
    )
    simulate_partial_write(f"{out}/actions/files/load=1")
    landing_zone = ingest.get_landing_zone(spark, out, "action")
    assert collect_sorted_rows(landing_zone.rows()) == parse_expected_rows(
        first_file_dir, "action"
    )
    assert (
        collect_sorted_rows(ingest.action_csv_ingest(spark, awkward_dir, out))
        == expected
    )
    assert (
        collect_sorted_rows(ingest.action_csv_ingest(spark, awkward_dir, out))
        == expected
    )
    quarantine_df = spark.read.parquet(f"{out}/actions/quarantine")
    assert quarantine_df.count() == sum(row[-1] for row in expected)


def test_date_window_prunes_month_partitions(spark, medium_dir, out):
    actions_df = ingest.action_csv_ingest(spark, medium_dir, out)
    february_df = ingest.get_landing_zone(spark, out, "action").rows_in(REPORT_MONTH)
    assert Path(out, "actions/rows/load=0/month=2017-02-01").is_dir()
    assert re.search(
        r"PartitionFilters: \[[^]]*month#\d+ >= 2017-02-01",
        get_physical_plan(february_df),
    )
    assert_tables_equal(february_df, actions_df.filter(REPORT_MONTH.contains("a_date")))


def test_header_drift_reports_missing_and_extra_columns(spark, awkward_dir, out):
    for _ in range(2):
        ingest.order_csv_ingest(spark, awkward_dir, out)
    assert collect_sorted_rows(
        spark.read.parquet(f"{out}/orders/header_drift").drop("load")
    ) == [
        (6, "order_6.csv", [], ["channel"]),
        (7, "order_7.csv", ["sku_id", "o_area"], ["O_AREA", ""]),
    ]


def test_preserves_line_numbers_and_bytes_across_file_splits(spark, tmp_path):
    # Synthetic files containing bytes that are not valid text.
    files = {
        "a.csv": [b"%d,\xd0\xa1\xff\r" % n if n % 7 else b"" for n in range(1, 3000)],
        "b c.csv": [b"one", b"two"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_bytes(b"\n".join(lines))
    with settings(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        numbered_df, _ = number_lines(
            spark.read.text(f"{tmp_path}/*.csv", lineSep="\n")
        )
    assert collect_sorted_rows(
        numbered_df.select("file_name", "line_no", "line_bytes")
    ) == [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, start=1)
    ]


def test_dense_lines_table_is_parsed_in_parallel(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr("ordercast.sources.raw_lines.MOST_LINES_PER_TASK", 100)
    lines_df = read_feed_lines(spark, awkward_dir, "order")
    assert lines_df.rdd.getNumPartitions() == spark.sparkContext.defaultParallelism
    orders_df = ingest.order_csv_ingest(spark, awkward_dir)
    assert collect_sorted_rows(orders_df) == parse_expected_rows(awkward_dir, "order")


def test_ingested_files_are_not_reread(spark, tmp_path, out):
    header = ",".join(ACTION_SCHEMA)
    (tmp_path / "action 1.csv").write_text(f"{header}\n1,1,2017-02-01,1,1\n")
    ingest.action_csv_ingest(spark, str(tmp_path), out)
    # Write an invalid checksum so that any later read of the file fails.
    (tmp_path / ".action 1.csv.crc").write_bytes(b"crc\0\0\0\2\0\0\0\0\0")
    (tmp_path / "action 2.csv").write_text(f"{header}\n2,1,2017-02-02,1,1\n")

    for _ in range(2):
        actions_df = ingest.action_csv_ingest(spark, str(tmp_path), out)
        assert collect_sorted_rows(actions_df.select("user_id", "line_no")) == [
            (1, 2),
            (2, 2),
        ]
    with pytest.raises(Exception, match="Checksum"):
        ingest.action_csv_ingest(spark, str(tmp_path))


def deliver(path, *user_ids):
    path.parent.mkdir(parents=True, exist_ok=True)
    lines = [
        ",".join(ACTION_SCHEMA),
        *(f"{user_id},1,2017-02-01,1,1" for user_id in user_ids),
    ]
    path.write_text("\n".join(lines))


def test_deduplicates_files_by_content_not_just_name(spark, tmp_path, out):
    def ingest_and_get_user_ids(subdir):
        actions_df = ingest.action_csv_ingest(spark, str(tmp_path / subdir), out)
        return sorted(row.user_id for row in actions_df.collect())

    for subdir, user_id in (("m1", 1), ("m2", 2), ("copy_of_m1", 1)):
        deliver(tmp_path / subdir / "action.csv", user_id)
    assert ingest_and_get_user_ids("m1") == [1]
    assert ingest_and_get_user_ids("m2") == [1, 2]
    assert ingest_and_get_user_ids("copy_of_m1") == [1, 2]
    deliver(tmp_path / "m1" / "action.csv", 30)
    assert ingest_and_get_user_ids("m1") == [1, 2, 30]
    with pytest.raises(FileNotFoundError, match="no order files"):
        ingest.order_csv_ingest(spark, str(tmp_path / "m1"), out)


def compute_expected_ledger(data_dir):
    for feed in SCHEMAS:
        parsed_rows = parse_expected_rows(data_dir, feed)
        for file_id, n_lines in Counter(
            key[0] for key in raw_lines(data_dir, feed)
        ).items():
            rows = [row for row in parsed_rows if row[0] == file_id]
            user_ids = {row[2] for row in rows} - {None}
            event_times = [
                value for row in rows for value in row if isinstance(value, date)
            ]
            dates = sorted(
                date.fromordinal(event_time.toordinal()) for event_time in event_times
            ) or [None]
            counts = n_lines, len(rows), sum(row[-1] for row in rows), len(user_ids)
            yield feed, file_id, *counts, dates[0], dates[-1]


@pytest.mark.parametrize("data", ["awkward_dir", "medium_dir", "quiet_dir"])
def test_ledger_accounts_for_every_file_and_line(spark, request, out, data):
    data_dir = request.getfixturevalue(data)
    assert_rows_equal(
        ingest.export_folder_load(spark, data_dir, out),
        compute_expected_ledger(data_dir),
    )
    simulate_partial_write(f"{out}/comments/files/load=0")
    assert_rows_equal(
        ingest.export_folder_load(spark, data_dir, out),
        compute_expected_ledger(data_dir),
    )


def test_discovers_export_files_by_name_in_subdirectories(
    spark, tmp_path, out, monkeypatch
):
    monkeypatch.setattr("ordercast.sources.raw_lines.FILES_PER_LOAD", 2)
    input_dir = tmp_path / "inbox"
    deliver(input_dir / "feb [1]+%" / "shop_user_action.csv", 1, 2, 2)
    deliver(input_dir / "mar" / "order_desk_user_action.csv", 3)
    deliver(input_dir / "mar" / "action_without_rows.csv")
    deliver(input_dir / "notes.csv", 4)
    profiles_csv = ",".join(EXPORTED_PROFILE_SCHEMA) + "\n7,30,1,2,小明\n"
    (input_dir / "shop_user_basic_info.csv").write_bytes(profiles_csv.encode("gbk"))
    action_date = date(2017, 2, 1)

    for _ in range(2):
        assert collect_sorted_rows(
            ingest.export_folder_load(spark, str(input_dir), out).drop("file_id")
        ) == [
            ("action", 1, 0, 0, 0, None, None),
            ("action", 2, 1, 0, 1, action_date, action_date),
            ("action", 4, 3, 0, 2, action_date, action_date),
            ("profile", 2, 1, 0, 1, None, None),
        ]
    [unknown_file] = spark.read.parquet(f"{out}/unknown_files").collect()
    assert unknown_file.path.endswith("inbox/notes.csv")
    assert ingest.get_landing_zone(spark, out, "action").loads() == [0, 1]
    assert (
        ingest.get_landing_zone(spark, out, "profile").rows().first().nickname == "小明"
    )


def compute_expected_features(data_dir, output_dir):
    rows_by_feed = {
        feed: [row[2:-1] for row in parse_expected_rows(data_dir, feed)]
        for feed in SCHEMAS
    }
    profiles = [row[:4] for row in rows_by_feed.pop("profile") if row[0] is not None]
    fact_tables = {
        f"user_{feed}s": [(*row, None) for row in rows_by_feed[feed]]
        for feed in rows_by_feed
    }
    typed_dir = made_up_shop.write(output_dir, user_profiles=profiles, **fact_tables)
    return run_sql(exports_sql.FEATURE_LABEL_EXPORT, typed_dir)


@pytest.mark.parametrize("data", ["awkward_dir", "medium_dir"])
def test_builds_features_from_raw_lines(spark, request, tmp_path, out, data):
    data_dir = request.getfixturevalue(data)
    features_df = exports.csv_exports_to_features(spark, data_dir, out)
    assert_tables_equal(
        features_df, compute_expected_features(data_dir, tmp_path / "typed")
    )

    report = [
        line for lines in read_csv_files(f"{out}/malformed_lines") for line in lines[1:]
    ]
    malformed_counts = Counter(
        r[0] for feed in SCHEMAS for r in parse_expected_rows(data_dir, feed) if r[-1]
    )
    assert Counter({int(line[0]): int(line[3]) for line in report}) == malformed_counts


def test_builds_features_from_raw_file_directory(spark, medium_dir, tmp_path):
    files = defaultdict(bytes)
    for feed in SCHEMAS:
        for (file_id, _), line in sorted(raw_lines(medium_dir, feed).items()):
            files[f"{feed}_{file_id}.csv"] += (
                line if feed == "profile" else line.encode()
            ) + b"\n"
    for name, content in files.items():
        (tmp_path / name).write_bytes(content)

    features_df = exports.csv_exports_to_features(spark, str(tmp_path))

    assert_tables_equal(
        features_df, compute_expected_features(medium_dir, tmp_path / "typed")
    )
    for job in (ingest.profile_gbk_ingest, ingest.csv_schema_inference):
        assert_tables_equal(
            *[
                job(spark, str(source)).drop("file_id")
                for source in (tmp_path, medium_dir)
            ]
        )

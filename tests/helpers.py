"""Test helpers for comparing results, running DuckDB SQL and inspecting output directories."""

import csv
import math
from pathlib import Path

import duckdb
import pyarrow as pa

from ordercast.plans.exports_sql import labelled_features_sql
from ordercast.sources.schemas import TABLE_SCHEMAS


def run_sql(sql, data_dir, tables=TABLE_SCHEMAS):
    """Run a DuckDB query over the tables in a data directory and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in tables:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.sql(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
        return connection.sql(sql).to_arrow_table()


def load_training_and_scoring_sets(data_dir):
    """Return each user's features, label and target day for April and for May, ordered by user ID."""
    date_ranges = [
        ("2016-07-01", "2017-04-01", "2017-05-01"),
        ("2016-08-01", "2017-05-01", "2017-06-01"),
    ]
    return [
        run_sql(
            f"""SELECT *, coalesce(earliest_date - DATE '{cutoff}', 30) AS target_day
            FROM ({labelled_features_sql(start, cutoff, end)}) ORDER BY user_id""",
            data_dir,
        )
        for start, cutoff, end in date_ranges
    ]


def collect_sorted_rows(table):
    """Collect a DataFrame or Arrow table as sorted tuples, with nulls last."""
    table = table.toArrow() if hasattr(table, "toArrow") else table
    non_double_indices = [
        i for i, field in enumerate(table.schema) if str(field.type) != "double"
    ]
    sort_indices = non_double_indices + [
        i for i in range(table.num_columns) if i not in non_double_indices
    ]
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_indices]
    )


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return left == right


def assert_tables_equal(actual, expected):
    """Assert that both tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        t.toArrow() if hasattr(t, "toArrow") else t for t in (actual, expected)
    )
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected), strict=False
    ):
        assert all(
            map(_is_close, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert actual.num_rows == expected.num_rows


def assert_rows_equal(actual, expected):
    """Assert that the result contains exactly the expected tuples, ignoring row order."""
    actual = actual.toArrow() if hasattr(actual, "toArrow") else actual
    records = [dict(zip(actual.column_names, row, strict=True)) for row in expected]
    assert_tables_equal(actual, pa.Table.from_pylist(records, actual.schema))


def read_csv_files(directory):
    """Return the rows of each CSV file in a directory, as lists of fields."""
    paths = sorted(Path(directory).glob("*.csv"))
    return [list(csv.reader(path.read_text().splitlines())) for path in paths]


def get_file_mtimes(directory):
    """Return the modification time of every file under a directory, for detecting rewrites."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def simulate_partial_write(directory):
    """Simulate an interrupted write by removing ``_SUCCESS`` and adding a corrupt part file."""
    Path(directory, "_SUCCESS").unlink()
    Path(directory, "part-cut-short.parquet").write_bytes(b"made up for the test")


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()

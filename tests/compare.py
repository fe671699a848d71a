"""Helpers for comparing actual and expected rows, ignoring row order and allowing a floating-point tolerance."""

from __future__ import annotations

import io
import math
from contextlib import redirect_stdout

from tests.brute_force import bronze, distances, feed, indicators, open_results, zones


def collect_rows(df):
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def assert_same_rows(actual, expected):
    def sort_key(row):
        exact_values = [str(value) for value in row if not isinstance(value, float)]
        return exact_values, [
            round(value, 7) for value in row if isinstance(value, float)
        ]

    def values_match(a, b):
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-8, abs_tol=1e-13)
        return a == b

    actual, expected = (
        sorted(map(tuple, rows), key=sort_key) for rows in (actual, expected)
    )
    mismatches = [
        (a, b)
        for a, b in zip(actual, expected)
        if len(a) != len(b) or not all(map(values_match, a, b))
    ]
    assert not mismatches and len(actual) == len(
        expected
    ), f"{len(actual)} rows for {len(expected)} expected; {len(mismatches)} differ (actual, expected): {mismatches[:3]}"


def assert_matches_brute_force(job_name, tables, rows):
    """Check a job's output against its brute-force reference, or against its documented bounds if it has none."""
    for module in (bronze, zones, indicators, distances, feed):
        if hasattr(module, job_name):
            return assert_same_rows(rows, getattr(module, job_name)(tables))
    return getattr(open_results, job_name)(tables, rows)


def get_query_plan(df):
    buffer = io.StringIO()
    with redirect_stdout(buffer):
        df.explain()
    return buffer.getvalue()

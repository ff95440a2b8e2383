"""Waiting requests against a count at every moment."""

from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pyarrow.parquet as pq
import pytest

from ledgerlight.operators.waiting import waiting_peaks
from ledgerlight.plans import requests
from table_rows import assert_same_rows, data

HOUR = timedelta(hours=1)


def expected_peaks(received, answers):
    """`answers`: request_id -> (model, finished_at)."""
    waits = defaultdict(list)
    for request_id, (model, end) in answers.items():
        if request_id in received and received[request_id] < end:
            waits[model].append((received[request_id], end))
    rows = []
    for model, spans in waits.items():
        hours = set()
        for begin, end in spans:
            hour = begin.replace(minute=0, second=0, microsecond=0)
            while hour < end:
                hours.add(hour)
                hour += HOUR
        for hour in hours:
            near = [(b, e) for b, e in spans if b < hour + HOUR and e > hour]
            moments = {max(b, hour) for b, _ in near}
            peak, at = min((-sum(b <= m < e for b, e in near), m) for m in moments)
            rows.append((model, hour, -peak, at))
    return rows


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_logged_requests(spark, folder):
    received = {r["request_id"]: r["received_at"] for r in pq.read_table(f"{data(folder)}/gen_requests.parquet").to_pylist()}
    latest = {}
    for r in sorted(pq.read_table(f"{data(folder)}/model_outputs.parquet").to_pylist(), key=lambda r: r["attempt"]):
        latest[r["request_id"]] = r["model"], r["finished_at"]
    assert_same_rows(requests.waiting_peaks(spark, data(folder)).collect(), expected_peaks(received, latest))


def test_waits_over_hours_and_ends_at_their_edges(spark):
    at = lambda hours: datetime(2026, 3, 1, tzinfo=UTC) + hours * HOUR
    spans = {1: ("a", 0.5, 3.0), 2: ("a", 1.0, 1.25), 3: ("a", 1.25, 1.5), 4: ("a", 2.0, 2.0), 5: ("b", 4.0, 3.0), 6: ("c", 0.999, 5.5),
             7: ("a", 7.0, 7.1), 8: ("a", 0.0, 1.0)}
    rows = [(k, begin, end, m) for k, (m, begin, end) in spans.items()]
    received = spark.createDataFrame([(k, at(b)) for k, b, _, _ in rows], "request_id long, received_at timestamp")
    outputs = spark.createDataFrame([(k, 1, m, at(e)) for k, _, e, m in rows],
                                    "request_id long, attempt int, model string, finished_at timestamp")
    want = expected_peaks({k: at(b) for k, b, _, _ in rows}, {k: (m, at(e)) for k, _, e, m in rows})
    assert ("a", at(1), 2, at(1)) in want
    assert_same_rows(waiting_peaks(received, outputs).collect(), want)

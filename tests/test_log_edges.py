"""Edges of the response log: trailing text, folders of part files, late rows and an empty log (all made up)."""

import datetime as dt

from dailyseries import schemas
from dailyseries.functions import columns
from dailyseries.plans import streams
from dailyseries.sources.payloads import classify
from dailyseries.store import Warehouse, new_workspace

GOOD = ('{"daily": {"time": ["2025-06-01"], "temperature_2m_max": [%s], "temperature_2m_min": [1.0], '
        '"temperature_2m_mean": [2.0], "precipitation_sum": [0.0]}}')


def row(number, body, fetched=1, received=1):
    day = lambda d: dt.datetime(2025, 6, d, 6)
    return (number, "Made-up Town", "https://x.test/v1/forecast?latitude=1&longitude=2", day(fetched), day(received), 200, body)


def log_of(spark, rows):
    return spark.createDataFrame(rows, schemas.FETCH_LOG)


def test_only_white_space_may_follow_the_object(spark):
    bodies = [GOOD % 1, GOOD % 1 + "\n", GOOD % 1 + " " + GOOD % 1, GOOD % 1 + " x}", "[]"]
    found = classify(log_of(spark, [row(i, b) for i, b in enumerate(bodies)])).orderBy("payload_id").collect()
    assert [r.reason for r in found] == [None, None, "bad_json", "bad_json", "bad_json"]


def test_endpoint_trims_all_white_space(spark):
    frame = spark.createDataFrame([("\th.test/\n",)], ["host"])
    assert frame.select(columns.endpoint_url("host")).first()[0] == "https://h.test/v1/forecast"


def test_streams_read_a_folder_of_part_files(spark):
    folder = new_workspace(spark, "edge-log")
    log_of(spark, [row(1, GOOD % 10), row(2, GOOD % 11, 2, 2)]).repartition(2).write.parquet(f"{folder}/fetch_log.parquet")
    assert sum(r.payloads for r in streams.stream_health(spark, folder).collect()) == 2


def test_a_resumed_replay_applies_late_rows_and_an_empty_log_changes_nothing(spark):
    wh = Warehouse(spark, new_workspace(spark, "edge-replay"))
    wh.replace("raw_daily", spark.createDataFrame(
        [("Elsewhere", 1.0, 2.0, dt.date(2025, 1, 1), 3.0, 1.0, 2.0, 0.0, dt.datetime(2025, 1, 2))], schemas.RAW_DAILY))
    wh.replace("fetch_log", log_of(spark, []))
    assert streams.resumable_replay(wh).count() == 1
    wh.append("fetch_log", log_of(spark, [row(1, GOOD % 10, 5, 5)]))
    assert streams.resumable_replay(wh).count() == 2
    late = (GOOD % 20).replace("2025-06-01", "2025-05-31")
    wh.append("fetch_log", log_of(spark, [row(2, late, 4, 6)]))
    assert streams.resumable_replay(wh).count() == 3
    for payload_id, day, received in ((3, "2025-05-30", 6), (4, "2025-05-29", 3)):  # as late as, and earlier than, the newest one seen
        wh.append("fetch_log", log_of(spark, [row(payload_id, (GOOD % 20).replace("2025-06-01", day), 2, received)]))
        assert streams.resumable_replay(wh).count() == payload_id + 1

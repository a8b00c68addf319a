"""Bodies that are, or are not, one complete JSON document; all are made up for these tests."""

import datetime as dt
from tickboard.sources.feed import snapshot_scan
from tickboard.sources.tables import FEED_SNAPSHOTS

GOOD = '{"meta": {"time": 1700000000}, "data": {"1": {"code": "A", "alis": 1.10}}}'
BODIES = {
    GOOD: "ok",
    GOOD + "\n": "ok",
    "\r\n" + GOOD + "\r\n": "ok",
    GOOD + "\t": "ok",
    GOOD + GOOD: "corrupt",
    GOOD + "," + GOOD: "corrupt",
    GOOD + " x}": "corrupt",
    GOOD + "],[1": "corrupt",
    GOOD[:-1]: "corrupt",
    GOOD.replace('"', "'"): "corrupt",
    GOOD.replace("1.10", "NaN"): "corrupt",
    "": "corrupt",
    "<html></html>": "corrupt",
    "[1]": "no_meta",
    "null": "no_meta",
    '{"data": {}}': "no_meta",
    '{"meta": {"time": null}, "data": {}}': "no_meta",
    '{"meta": {"time": "5"}, "data": []}': "no_data",
    '{"meta": {"time": "5"}}': "no_data",
    '{"meta": {"time": "5"}, "data": "{\\"1\\": {}}"}': "no_data",
    '{"meta": {"time": "5"}, "data": {}}': "ok",
}


def test_status_of_bodies(spark):
    rows = [(str(i), dt.datetime(2024, 1, 1), body) for i, body in enumerate(BODIES)]
    found = {r.file_name: r.status for r in snapshot_scan(spark.createDataFrame(rows, FEED_SNAPSHOTS)).collect()}
    assert {body: found[str(i)] for i, body in enumerate(BODIES)} == BODIES

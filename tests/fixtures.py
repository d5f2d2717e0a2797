"""Small hand-built inputs. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt

from pricelake.schemas import LANDED_BRONZE

LANDED_AT = dt.datetime(2024, 1, 3, 0, 0, 0)

# (ingest_seq, commodity_name, price_usd, timestamp, source) of one dirty landed batch.
DIRTY_ROWS = [
    (1, " gold ", "100", "2024-01-01T10:00:00+00:00", " feed "),
    (2, "GOLD", "110", "2024-01-01T06:00:00-05:00", "feed"),
    (3, "Gold", "99", "2024-01-01T23:30:00-05:00", "feed"),
    (4, "Gold", "98", "2024-01-02T04:30:00+00:00", "other"),
    (5, "crude-oil", "7.5e1", "2024-01-01T10:00:00+00:00", "feed"),
    (6, None, "1", "2024-01-01T10:30:00+00:00", "feed"),
    (7, "Gold", "abc", "2024-01-01T10:30:00+00:00", "feed"),
    (8, "Gold", "0", "2024-01-01T10:30:00+00:00", "feed"),
    (9, "Gold", "-3", "2024-01-01T10:30:00+00:00", "feed"),
    (10, "Gold", "NaN", "2024-01-01T10:30:00+00:00", "feed"),
    (11, "Gold", "1d", "2024-01-01T10:30:00+00:00", "feed"),
    (12, "Gold", "1", "2024-02-30T00:00:00+00:00", "feed"),
    (13, "Gold", "1", "2024-01-01T10:30:00+00:00", None),
]


def landed(spark, rows=DIRTY_ROWS, batch_id="20240102_000000", file_name=None, landed_at=LANDED_AT):
    file_name = file_name or f"bronze_prices_{batch_id}.csv"
    return spark.createDataFrame(
        [(seq, batch_id, file_name, landed_at, n, p, t, s) for seq, n, p, t, s in rows], LANDED_BRONZE
    )

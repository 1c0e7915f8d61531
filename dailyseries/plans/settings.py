"""Default settings of the daily run.

The stored raw history ends on 2025-03-31, so the first forecast run is on
2025-04-01; the reference ingest day is 2025-06-15 with its 07:00 UTC run.
"""

import datetime as dt

FORECAST_DAY = dt.date(2025, 4, 1)
FORECAST_RUN_TS = dt.datetime(2025, 4, 1, 7, 0, 0)
INGEST_DAY = dt.date(2025, 6, 15)
INGEST_RUN_TS = dt.datetime(2025, 6, 15, 7, 0, 0)
FIRST_LOAD_DAY = dt.date(2025, 9, 30)
FIRST_LOAD_TS = dt.datetime(2025, 9, 30, 7, 0, 0)
TRAINING_END = dt.date(2025, 7, 31)
REFRESH_DAY = dt.date(2025, 6, 3)
HISTORY_DAYS = 60
HORIZON_DAYS = 7
METRIC = "temp_max"
PCT_BOUND = 150.0
REQUEST_RUN_ID = 2025061501
SNAPSHOT_AT = dt.datetime(2025, 3, 30, 12, 0, 0)

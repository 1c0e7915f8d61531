"""Shared SQL fragments of the reference queries (standard SQL over the stored tables).

The reference queries state, in plain SQL, what a plan returns; the tests run
them on an embedded SQL engine over the same tables and compare results.
"""

# The raw table as one clean row per (location_name, date): NaN as NULL,
# latest ingested_at first, then the greatest temp_max with NULL lowest.
CURRENT_RAW = """
raw_clean AS (
  SELECT location_name, latitude, longitude, date,
         CASE WHEN isnan(temp_max) THEN NULL ELSE temp_max END AS temp_max,
         CASE WHEN isnan(temp_min) THEN NULL ELSE temp_min END AS temp_min,
         CASE WHEN isnan(temp_mean) THEN NULL ELSE temp_mean END AS temp_mean,
         CASE WHEN isnan(precip_mm) THEN NULL ELSE precip_mm END AS precip_mm,
         ingested_at
  FROM raw_daily
),
cur AS (
  SELECT location_name, latitude, longitude, date, temp_max, temp_min, temp_mean, precip_mm, ingested_at
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY location_name, date
      ORDER BY ingested_at DESC, temp_max DESC NULLS LAST, latitude DESC NULLS LAST,
               longitude DESC NULLS LAST, temp_min DESC NULLS LAST, temp_mean DESC NULLS LAST,
               precip_mm DESC NULLS LAST) AS rn
    FROM raw_clean)
  WHERE rn = 1
)"""

FINAL = CURRENT_RAW + """,
final AS (
  SELECT location_name, date, temp_max, temp_min, temp_mean, false AS is_forecast,
         CAST(NULL AS VARCHAR) AS model_name FROM cur
  UNION ALL
  SELECT location_name, forecast_date AS date, predicted_temp_max AS temp_max,
         CAST(NULL AS DOUBLE), CAST(NULL AS DOUBLE), true, model_name FROM forecast_daily
),
mart AS (
  SELECT location_name, date AS observation_date, temp_max, temp_min, temp_mean, is_forecast, model_name,
    avg(temp_max) OVER (PARTITION BY location_name, is_forecast ORDER BY date
                        ROWS BETWEEN 6 PRECEDING AND CURRENT ROW) AS temp_max_7d_moving_avg,
    CASE WHEN lag(temp_max) OVER w IS NOT NULL AND abs(lag(temp_max) OVER w) > 1e-9 AND temp_max IS NOT NULL
         THEN (temp_max - lag(temp_max) OVER w) / lag(temp_max) OVER w * 100.0 END
      AS temp_max_pct_change_vs_prior_day
  FROM final
  WINDOW w AS (PARTITION BY location_name, is_forecast ORDER BY date)
)"""


def history(as_of: str = "2025-04-01", days: int = 60, metric: str = "temp_max") -> str:
    """Training rows: current raw rows on or after ``as_of - days``."""
    return CURRENT_RAW + f""",
hist AS (
  SELECT location_name, date, {metric} AS v FROM cur
  WHERE date >= DATE '{as_of}' - INTERVAL {days} DAY
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY location_name ORDER BY v IS NULL, date DESC) AS rn FROM hist
),
stats AS (
  SELECT location_name, min(date) AS train_start_date, max(date) AS train_end_date,
         count(*) AS n_rows, count(v) AS n_values,
         avg(CASE WHEN rn <= 7 THEN v END) AS prediction,
         CAST(count(CASE WHEN rn <= 7 THEN v END) AS INTEGER) AS n_used
  FROM ranked GROUP BY location_name
),
reg AS (SELECT DISTINCT location_name FROM site_registry WHERE location_name IS NOT NULL),
starts AS (
  SELECT reg.location_name, coalesce(prediction, 0.0) AS prediction, train_start_date, train_end_date,
         coalesce(CAST(train_end_date + INTERVAL 1 DAY AS DATE), DATE '{as_of}') AS first_date
  FROM reg LEFT JOIN stats USING (location_name)
)"""


def forecast(as_of: str = "2025-04-01", days: int = 60, horizon: int = 7, metric: str = "temp_max") -> str:
    """The forecast batch for one run."""
    return "WITH " + history(as_of, days, metric) + f"""
SELECT location_name, CAST(first_date + to_days(CAST(k AS INTEGER)) AS DATE) AS forecast_date,
       prediction AS predicted_temp_max, 'rolling_mean_7' AS model_name, train_start_date, train_end_date
FROM starts, range({horizon}) t(k)"""


# Every distinct response with its parsed arrays, first failing reason and date count.
CLASSIFIED = """
dp AS (SELECT DISTINCT * FROM fetch_log),
j AS (
  SELECT *, coalesce(json_type(CASE WHEN json_valid(body) THEN body ELSE 'null' END) = 'OBJECT', false) AS is_obj FROM dp
),
arr AS (
  SELECT *,
    CAST(json_extract(CASE WHEN is_obj THEN body ELSE '{}' END, '$.daily.time') AS VARCHAR[]) AS t,
    CAST(json_extract(CASE WHEN is_obj THEN body ELSE '{}' END, '$.daily.temperature_2m_max') AS DOUBLE[]) AS a_max,
    CAST(json_extract(CASE WHEN is_obj THEN body ELSE '{}' END, '$.daily.temperature_2m_min') AS DOUBLE[]) AS a_min,
    CAST(json_extract(CASE WHEN is_obj THEN body ELSE '{}' END, '$.daily.temperature_2m_mean') AS DOUBLE[]) AS a_mean,
    CAST(json_extract(CASE WHEN is_obj THEN body ELSE '{}' END, '$.daily.precipitation_sum') AS DOUBLE[]) AS a_prc
  FROM j
),
cls AS (
  SELECT *,
    CASE
      WHEN http_status <> 200 THEN 'http_error'
      WHEN NOT is_obj THEN 'bad_json'
      WHEN coalesce(list_bool_or(list_transform(t, lambda x: x IS NULL
             OR NOT regexp_full_match(x, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
             OR try_strptime(x, '%Y-%m-%d') IS NULL)), false) THEN 'bad_date'
      WHEN (a_max IS NOT NULL AND len(a_max) < coalesce(len(t), 0))
        OR (a_min IS NOT NULL AND len(a_min) < coalesce(len(t), 0))
        OR (a_mean IS NOT NULL AND len(a_mean) < coalesce(len(t), 0))
        OR (a_prc IS NOT NULL AND len(a_prc) < coalesce(len(t), 0)) THEN 'short_array'
      WHEN coalesce(len(t), 0) >= 2
        AND (a_max IS NULL OR a_min IS NULL OR a_mean IS NULL OR a_prc IS NULL) THEN 'missing_metric'
    END AS reason
  FROM arr
),
flat AS (
  SELECT payload_id, CAST(k - 1 AS INTEGER) AS pos, location_name, fetched_at,
         CAST(regexp_extract(request_url, '[?&]latitude=([^&#]*)', 1) AS DOUBLE) AS latitude,
         CAST(regexp_extract(request_url, '[?&]longitude=([^&#]*)', 1) AS DOUBLE) AS longitude,
         CAST(t[k] AS DATE) AS date, a_max[k] AS temp_max, a_min[k] AS temp_min,
         a_mean[k] AS temp_mean, a_prc[k] AS precip_mm
  FROM cls, LATERAL (SELECT unnest(range(1, coalesce(len(t), 0) + 1)) AS k)
  WHERE reason IS NULL
)"""

# The raw table after applying the latest valid report of every key.
REPLAYED = CURRENT_RAW + "," + CLASSIFIED + """,
latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY location_name, date ORDER BY fetched_at DESC, payload_id DESC) AS rn
    FROM flat) WHERE rn = 1
),
replayed AS (
  SELECT location_name, latitude, longitude, date, temp_max, temp_min, temp_mean, precip_mm,
         fetched_at AS ingested_at FROM latest
  UNION ALL
  SELECT c.* FROM cur c WHERE NOT EXISTS (
    SELECT 1 FROM latest l WHERE l.location_name = c.location_name AND l.date = c.date)
)"""

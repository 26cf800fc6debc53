"""Shared building blocks of the reference SQL (DuckDB dialect)."""

# Settled value per (source, series_id, field, obs_date): the usable value read last.
SETTLED_CTE = """
settled AS (
  SELECT source, series_id, field, obs_date, value FROM (
    SELECT source, series_id, field, obs_date, value,
           row_number() OVER (PARTITION BY source, series_id, field, obs_date
                              ORDER BY fetched_at DESC, batch_id DESC, row_pos DESC) AS rn
    FROM quotes WHERE value IS NOT NULL AND NOT isnan(value)) t
  WHERE rn = 1)
"""

# Latest row per key, value as stored (null and NaN kept).
LATEST_CTE = """
latest AS (
  SELECT source, series_id, field, obs_date, value FROM (
    SELECT source, series_id, field, obs_date, value,
           row_number() OVER (PARTITION BY source, series_id, field, obs_date
                              ORDER BY fetched_at DESC, batch_id DESC, row_pos DESC) AS rn
    FROM quotes) t
  WHERE rn = 1)
"""

# Cleaned official rates: one row per (bank_code, currency, rate_date), latest fetch.
# Ties inside one fetch prefer a present rate, then the larger rate and lot size.
FX_LATEST_CTE = """
fx_latest AS (
  SELECT bank_code, currency, rate_date, lot_size, rate,
         rate / coalesce(lot_size, 1) AS per_unit FROM (
    SELECT bank_code, upper(trim(currency)) AS currency, rate_date, lot_size, rate,
           row_number() OVER (PARTITION BY bank_code, upper(trim(currency)), rate_date
                              ORDER BY fetched_at DESC, batch_id DESC,
                                       rate DESC NULLS LAST, lot_size DESC NULLS LAST) AS rn
    FROM fx_rates) t
  WHERE rn = 1)
"""

# Daily calendar of settled series: one row per day, value carried forward.
CALENDAR_CTE = """
spans AS (
  SELECT source, series_id, field, obs_date, value,
         lead(obs_date) OVER (PARTITION BY source, series_id, field ORDER BY obs_date) AS next_date,
         lead(value) OVER (PARTITION BY source, series_id, field ORDER BY obs_date) AS next_value
  FROM settled),
calendar AS (
  SELECT source, series_id, field, obs_date AS start_date, value, next_date, next_value,
         CAST(unnest(generate_series(obs_date, coalesce(next_date - 1, obs_date), INTERVAL 1 DAY)) AS DATE) AS day
  FROM spans)
"""


def with_ctes(*ctes: str) -> str:
    return "WITH " + ",\n".join(c.strip() for c in ctes) + "\n"

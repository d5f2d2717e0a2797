-- Bronze rows with the parsed price (px), UTC market time (market_ts) and the first
-- cleaning rule each row fails (reason; null when it reaches Silver).
SELECT *,
  CASE
    WHEN commodity_name IS NULL OR commodity_name IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
      OR price_usd IS NULL OR price_usd IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
      OR "timestamp" IS NULL OR "timestamp" IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null')
      OR source IS NULL OR source IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null') THEN 'missing_field'
    WHEN px IS NULL OR isnan(px) OR isinf(px) OR px >= 1e12 THEN 'bad_price'
    WHEN px <= 0 THEN 'non_positive_price'
    WHEN market_ts IS NULL THEN 'bad_timestamp'
  END AS reason
FROM (
  SELECT *,
    CASE WHEN regexp_full_match(price_usd, '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
      THEN TRY_CAST(price_usd AS DOUBLE) END AS px,
    CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2}(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2}(?:\.[0-9]+)?)?)?(?:Z|[+-][0-9]{2}:?[0-9]{2})?') AND (CASE WHEN length(regexp_extract("timestamp", '(Z|[+-][0-9]{2}:?[0-9]{2})$', 1)) >= 5 THEN CAST(substr(regexp_extract("timestamp", '(Z|[+-][0-9]{2}:?[0-9]{2})$', 1), 2, 2) AS BIGINT) ELSE 0 END) < 24 AND (CASE WHEN length(regexp_extract("timestamp", '(Z|[+-][0-9]{2}:?[0-9]{2})$', 1)) >= 5 THEN CAST(right(regexp_extract("timestamp", '(Z|[+-][0-9]{2}:?[0-9]{2})$', 1), 2) AS BIGINT) ELSE 0 END) < 60 THEN
      TRY(make_timestamp(
        CAST(substr("timestamp", 1, 4) AS BIGINT), CAST(substr("timestamp", 6, 2) AS BIGINT), CAST(substr("timestamp", 9, 2) AS BIGINT),
        coalesce(TRY_CAST(nullif(regexp_extract("timestamp", '^.{10}[T ]([0-9]{2})', 1), '') AS BIGINT), 0),
        coalesce(TRY_CAST(nullif(regexp_extract("timestamp", '^.{10}[T ][0-9]{2}:([0-9]{2})', 1), '') AS BIGINT), 0),
        CAST(coalesce(TRY_CAST(nullif(regexp_extract("timestamp", '^.{10}[T ][0-9]{2}:[0-9]{2}:([0-9]{2})', 1), '') AS BIGINT), 0) AS DOUBLE)))
        + to_seconds(CASE WHEN left(regexp_extract("timestamp", '\.([0-9]+)', 1), 1) >= '5' THEN 1 ELSE 0 END)
        - to_seconds(CASE WHEN left(regexp_extract("timestamp", '(Z|[+-][0-9]{2}:?[0-9]{2})$', 1), 1) = '-' THEN -1 ELSE 1 END * ((CASE WHEN length(regexp_extract("timestamp", '(Z|[+-][0-9]{2}:?[0-9]{2})$', 1)) >= 5 THEN CAST(substr(regexp_extract("timestamp", '(Z|[+-][0-9]{2}:?[0-9]{2})$', 1), 2, 2) AS BIGINT) ELSE 0 END) * 3600 + (CASE WHEN length(regexp_extract("timestamp", '(Z|[+-][0-9]{2}:?[0-9]{2})$', 1)) >= 5 THEN CAST(right(regexp_extract("timestamp", '(Z|[+-][0-9]{2}:?[0-9]{2})$', 1), 2) AS BIGINT) ELSE 0 END) * 60))
    END AS market_ts
  FROM bronze_prices
)

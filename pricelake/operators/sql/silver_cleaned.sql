-- Surviving Bronze rows with Silver's normalised name, source, price and time.
SELECT ingest_seq, batch_id, file_name, landed_at,
  array_to_string(list_transform(regexp_extract_all(trim(commodity_name, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), '\p{L}+|\P{L}+'),
    lambda w: upper(w[1]) || lower(w[2:])), '') AS commodity_name,
  px, CAST(px AS DECIMAL(18,6)) AS price_usd, market_ts AS "timestamp",
  trim(source, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)) AS source,
  CAST(year(market_ts) AS INTEGER) AS year, CAST(month(market_ts) AS INTEGER) AS month,
  CAST(day(market_ts) AS INTEGER) AS day
FROM (/*bronze_parsed*/) WHERE reason IS NULL

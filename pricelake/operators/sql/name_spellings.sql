SELECT commodity_name AS raw_name,
  array_to_string(list_transform(regexp_extract_all(trim(commodity_name, chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || ' ' || chr(133) || chr(160) || chr(5760) || chr(8192) || chr(8193) || chr(8194) || chr(8195) || chr(8196) || chr(8197) || chr(8198) || chr(8199) || chr(8200) || chr(8201) || chr(8202) || chr(8232) || chr(8233) || chr(8239) || chr(8287) || chr(12288)), '\p{L}+|\P{L}+'),
    lambda w: upper(w[1]) || lower(w[2:])), '') AS normalized_name,
  count(*) AS rows_count
FROM bronze_prices WHERE commodity_name IS NOT NULL GROUP BY commodity_name

SELECT commodity_name AS name, commodity_group AS "group", price_usd AS current_price, today_high, today_low,
  date, time,
  CASE WHEN price_change_pct = 0 THEN '0.000' ELSE printf('%+.4f', price_change_pct) END AS price_change_pct,
  "timestamp", source
FROM (/*quote_snapshot*/)

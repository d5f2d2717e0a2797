SELECT b.ticker, c.commodity_name, b.bar_interval, b.bar_ts, b.high, b.low, b.close
FROM (/*distinct_bars*/) b JOIN commodity_catalog c ON b.ticker = c.ticker

"""Reference SQL (DuckDB dialect) for the order jobs, over the table ``shop_lines``.

Written independently of the DataFrame code as a check of it: window functions
instead of aggregates for the last store, explicit self-joins instead of
conditional aggregation for the three-month rows.
"""

# Order lines split into pieces; headers (any line containing 'dates') dropped.
_ORDER_PIECES = """
SELECT file, value, string_split(value, ',') AS p
FROM shop_lines
WHERE starts_with(file, 'orders/') AND NOT contains(value, 'dates')
"""

ORDER_SCAN = f"""
SELECT CAST(p[1] AS BIGINT) AS storeid, p[2] AS catid_1, p[3] AS catid_2, p[4] AS orderno,
       p[5] AS datestime, CAST(p[6] AS BIGINT) AS amt, p[7] AS userid
FROM ({_ORDER_PIECES}) t
WHERE len(p) >= 7 AND regexp_full_match(p[1], '[0-9]+') AND regexp_full_match(p[6], '-?[0-9]+') AND p[7] <> ''
"""

ORDER_REJECTS = f"""
SELECT file, value,
       CASE WHEN len(p) < 7 THEN 'short'
            WHEN NOT regexp_full_match(p[1], '[0-9]+') THEN 'bad_store'
            WHEN NOT regexp_full_match(p[6], '-?[0-9]+') THEN 'bad_amount'
            ELSE 'no_user' END AS reason
FROM ({_ORDER_PIECES}) t
WHERE NOT (len(p) >= 7 AND regexp_full_match(p[1], '[0-9]+') AND regexp_full_match(p[6], '-?[0-9]+')
           AND p[7] <> '')
"""

VIEW_SCAN = """
SELECT p[1] AS dates, p[2] AS time, p[3] AS storeid, p[4] AS catid_1, p[5] AS catid_2, p[6] AS userid
FROM (SELECT string_split(value, ',') AS p FROM shop_lines
      WHERE starts_with(file, 'views/') AND NOT contains(value, 'dates')) t
WHERE len(p) >= 6 AND p[6] <> ''
"""

ORDER_PERIODS = f"""
SELECT * FROM (
  SELECT o.*, CASE
    WHEN datestime >= '20150601000000' AND datestime <= '20150630000000' THEN '2015-06'
    WHEN datestime >= '20150701000000' AND datestime <= '20150731000000' THEN '2015-07'
    WHEN datestime >= '20150801000000' AND datestime <= '20150831000000' THEN '2015-08'
    WHEN datestime >= '20150901000000' AND datestime <= '20150931000000' THEN '2015-09'
  END AS period
  FROM ({ORDER_SCAN}) o) x
WHERE period IS NOT NULL
"""

MONTHLY_PROFILES = f"""
WITH op AS ({ORDER_PERIODS}),
ranked AS (
  SELECT userid, period, storeid,
         row_number() OVER (PARTITION BY userid, period ORDER BY datestime DESC, orderno DESC, storeid DESC) AS r
  FROM op),
agg AS (SELECT userid, period, count(*) AS n, sum(amt) AS total FROM op GROUP BY userid, period)
SELECT a.userid, a.period, r.storeid AS store, a.n,
       CAST(CASE WHEN a.total >= 0 THEN a.total // a.n ELSE -((-a.total) // a.n) END AS BIGINT) AS avg_amt
FROM agg a JOIN ranked r ON a.userid = r.userid AND a.period = r.period AND r.r = 1
"""

THREE_MONTH_JOIN = f"""
WITH p AS ({MONTHLY_PROFILES})
SELECT j.userid, j.store AS store_jun, j.n AS n_jun, j.avg_amt AS avg_amt_jun,
       l.store AS store_jul, l.n AS n_jul, l.avg_amt AS avg_amt_jul,
       a.store AS store_aug, a.n AS n_aug, a.avg_amt AS avg_amt_aug
FROM p j JOIN p l ON j.userid = l.userid JOIN p a ON j.userid = a.userid
WHERE j.period = '2015-06' AND l.period = '2015-07' AND a.period = '2015-08'
"""

CROSS_MONTH_AVERAGE = f"""
SELECT userid, CAST((n_jun + n_jul + n_aug) // 3 AS BIGINT) AS avg_n,
       CAST(CASE WHEN avg_amt_jun + avg_amt_jul + avg_amt_aug >= 0
                 THEN (avg_amt_jun + avg_amt_jul + avg_amt_aug) // 3
                 ELSE -((-(avg_amt_jun + avg_amt_jul + avg_amt_aug)) // 3) END AS BIGINT) AS avg_amt
FROM ({THREE_MONTH_JOIN}) t
"""

STORE_VOTE = f"""
SELECT userid, CASE WHEN store_jun = store_jul THEN store_jun ELSE store_aug END AS store
FROM ({THREE_MONTH_JOIN}) t
"""

PURCHASE_FORECAST = f"""
SELECT v.userid, v.store, c.avg_n, c.avg_amt
FROM ({STORE_VOTE}) v JOIN ({CROSS_MONTH_AVERAGE}) c ON v.userid = c.userid
"""

UNFORECAST_BUYERS = f"""
SELECT userid, store, n, avg_amt FROM ({MONTHLY_PROFILES}) p
WHERE period = '2015-09' AND userid NOT IN (SELECT userid FROM ({PURCHASE_FORECAST}) f)
"""

FORECAST_ACCURACY = f"""
WITH f AS ({PURCHASE_FORECAST}),
s AS (SELECT userid, store FROM ({MONTHLY_PROFILES}) p WHERE period = '2015-09')
SELECT CAST(count(*) FILTER (WHERE f.store = s.store) AS BIGINT) AS hits, CAST(count(*) AS BIGINT) AS forecasts,
       CASE WHEN count(*) = 0 THEN NULL
            ELSE CAST(count(*) FILTER (WHERE f.store = s.store) AS DOUBLE) / count(*) END AS accuracy
FROM f LEFT JOIN s ON f.userid = s.userid
"""

FORECAST_BY_STORE = f"""
WITH f AS ({PURCHASE_FORECAST}),
s AS (SELECT userid, store FROM ({MONTHLY_PROFILES}) p WHERE period = '2015-09')
SELECT f.store, CAST(count(*) AS BIGINT) AS forecasts,
       CAST(count(*) FILTER (WHERE f.store = s.store) AS BIGINT) AS hits
FROM f LEFT JOIN s ON f.userid = s.userid GROUP BY f.store
"""

HOLDOUT_LOOKUP = f"""
SELECT o.storeid, o.orderno, o.datestime, o.amt, o.userid,
       f.store AS forecast_store, f.avg_n AS forecast_n, f.avg_amt AS forecast_amt
FROM ({ORDER_SCAN}) o JOIN ({PURCHASE_FORECAST}) f ON o.userid = f.userid
WHERE o.datestime >= '20150901000000' AND o.datestime <= '20150931000000'
"""

STORE_MONTH_FUNNEL = f"""
WITH v AS (SELECT CAST(storeid AS BIGINT) AS storeid, substr(dates, 1, 7) AS month, CAST(count(*) AS BIGINT) AS views
           FROM ({VIEW_SCAN}) x
           WHERE regexp_full_match(storeid, '[0-9]+') AND regexp_full_match(substr(dates, 1, 7), '[0-9]{{4}}-[0-9]{{2}}')
           GROUP BY 1, 2),
o AS (SELECT storeid, substr(datestime, 1, 4) || '-' || substr(datestime, 5, 2) AS month,
             CAST(count(*) AS BIGINT) AS orders, CAST(count(DISTINCT userid) AS BIGINT) AS buyers
      FROM ({ORDER_SCAN}) y WHERE regexp_matches(datestime, '^[0-9]{{8}}') GROUP BY 1, 2)
SELECT coalesce(v.storeid, o.storeid) AS storeid, coalesce(v.month, o.month) AS month,
       coalesce(v.views, 0) AS views, coalesce(o.orders, 0) AS orders, coalesce(o.buyers, 0) AS buyers
FROM v FULL OUTER JOIN o ON v.storeid = o.storeid AND v.month = o.month
"""

JUNE_VIEW_DATES = f"""
SELECT CAST(row_number() OVER (ORDER BY dates) AS INTEGER) AS pos, dates
FROM (SELECT dates FROM ({VIEW_SCAN}) v WHERE dates >= '2015-06-01' AND dates <= '2015-06-31'
      ORDER BY dates LIMIT 30) t
"""

ORDER_LAST_VIEW = f"""
WITH o AS (SELECT row_number() OVER () AS row, *,
                  CASE WHEN regexp_full_match(datestime, '[0-9]{{14}}') THEN try_strptime(datestime, '%Y%m%d%H%M%S') END AS at
           FROM ({ORDER_SCAN}) s),
v AS (SELECT userid, CAST(storeid AS BIGINT) AS storeid, catid_1, catid_2, try_strptime(dates || ' ' || time, '%Y-%m-%d %H:%M:%S') AS at
      FROM ({VIEW_SCAN}) s WHERE regexp_full_match(storeid, '[0-9]+')
        AND regexp_full_match(dates || ' ' || time, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}'))
SELECT o.storeid, o.orderno, o.datestime, o.amt, o.userid, v.catid_1 AS view_catid_1, v.catid_2 AS view_catid_2,
       date_diff('second', v.at, o.at) AS wait_seconds
FROM o LEFT JOIN v ON v.userid = o.userid AND v.storeid = o.storeid AND v.at <= o.at
QUALIFY row_number() OVER (PARTITION BY o.row ORDER BY v.at DESC NULLS LAST, v.catid_1 DESC, v.catid_2 DESC) = 1
"""

# Bounds of the months of 2015 and of January 2016; June to August end early.
_MONTHS = """
SELECT strftime(m, '%Y-%m') AS month, strftime(m, '%Y%m') || '01000000' AS low,
       strftime(m, '%Y%m') || CASE strftime(m, '%Y-%m') WHEN '2015-06' THEN '30000000' WHEN '2015-07' THEN '31000000'
         WHEN '2015-08' THEN '31000000' WHEN '2015-09' THEN '31000000' ELSE '31235959' END AS high, i
FROM (SELECT DATE '2015-01-01' + to_months(CAST(i AS INTEGER)) AS m, i FROM range(13) r(i)) t
"""

FORECAST_BACKTEST = f"""
WITH months AS ({_MONTHS}),
s AS (SELECT o.userid, m.i, o.storeid AS store FROM ({ORDER_SCAN}) o JOIN months m ON o.datestime BETWEEN m.low AND m.high
      QUALIFY row_number() OVER (PARTITION BY o.userid, m.i ORDER BY o.datestime DESC, o.orderno DESC, o.storeid DESC) = 1),
f AS (SELECT a.i, a.userid, CASE WHEN a.store = b.store THEN a.store ELSE c.store END AS store
      FROM s a JOIN s b ON b.userid = a.userid AND b.i = a.i + 1 JOIN s c ON c.userid = a.userid AND c.i = a.i + 2)
SELECT m.month AS first_month, CAST(count(t.userid) AS BIGINT) AS hits, CAST(count(f.userid) AS BIGINT) AS forecasts,
       CASE WHEN count(f.userid) > 0 THEN count(t.userid) / count(f.userid) END AS accuracy
FROM months m LEFT JOIN f ON f.i = m.i LEFT JOIN s t ON t.userid = f.userid AND t.i = f.i + 3 AND t.store = f.store
WHERE m.i < 10 GROUP BY m.month
"""

REFERENCE_SQL = {
    "order_last_view": ORDER_LAST_VIEW,
    "forecast_backtest": FORECAST_BACKTEST,
    "order_scan": ORDER_SCAN,
    "order_rejects": ORDER_REJECTS,
    "view_scan": VIEW_SCAN,
    "order_periods": ORDER_PERIODS,
    "monthly_profiles": MONTHLY_PROFILES,
    "three_month_join": THREE_MONTH_JOIN,
    "cross_month_average": CROSS_MONTH_AVERAGE,
    "store_vote": STORE_VOTE,
    "purchase_forecast": PURCHASE_FORECAST,
    "unforecast_buyers": UNFORECAST_BUYERS,
    "forecast_accuracy": FORECAST_ACCURACY,
    "forecast_by_store": FORECAST_BY_STORE,
    "holdout_lookup": HOLDOUT_LOOKUP,
    "june_view_dates": JUNE_VIEW_DATES,
    "store_month_funnel": STORE_MONTH_FUNNEL,
}

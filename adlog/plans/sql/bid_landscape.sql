-- Bids, wins and the prices at ranks of the sorted won bids.
WITH bids AS (
  SELECT adplatformproviderid, adspacetype, iswin = 1 AS won, winprice
  FROM bid_log
  WHERE iseffective = 1 AND isbilling = 1 AND isbid = 1 AND adorderid <> 0 AND adplatformproviderid >= 100000
),
sorted AS (
  SELECT adplatformproviderid, adspacetype, count(*) AS bids, count(*) FILTER (WHERE won) AS won,
         list_sort(list(winprice) FILTER (WHERE won)) AS prices
  FROM bids
  GROUP BY 1, 2
)
SELECT adplatformproviderid, adspacetype, bids, won, won / bids AS win_rate,
       prices[CAST(ceil(won * 10 / 100) AS INTEGER)] AS price_p10,
       prices[CAST(ceil(won * 50 / 100) AS INTEGER)] AS price_p50,
       prices[CAST(ceil(won * 90 / 100) AS INTEGER)] AS price_p90
FROM sorted

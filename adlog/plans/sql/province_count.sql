-- Distinct provinces, the empty name counted.
SELECT count(DISTINCT coalesce(provincename, '')) AS n_provinces FROM bid_log

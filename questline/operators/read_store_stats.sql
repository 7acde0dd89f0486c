-- The flat store statistics, rows unchanged.
SELECT * FROM store_stats

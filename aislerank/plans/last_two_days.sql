-- The previous run day and the current one.
SELECT unnest([DATE '2025-04-02', DATE '2025-07-01']) AS run_day

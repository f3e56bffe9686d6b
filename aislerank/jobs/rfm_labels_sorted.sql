-- The current level-1 rows, ranked across categories.
SELECT rank() OVER (ORDER BY last_purchase DESC, order_count DESC, nmv DESC NULLS LAST)
           AS sort_rank,
       category_level1, customer_id, last_purchase, order_count, nmv, recency_id, frequency_id,
       monetary_id
FROM (${level1_runs}) WHERE date_id = 20250701

-- All repeat buyers scored against each other.
SELECT date_id, customer_id, last_purchase, order_count, nmv, recency_id, frequency_id,
       monetary_id, rfm_category_id
FROM (${whole_base_run})

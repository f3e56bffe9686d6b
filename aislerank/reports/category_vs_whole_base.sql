-- Agreement between a customer's standing in a level-1 category and in the whole shop.
SELECT category_level1, count(*) AS customers,
       count(*) FILTER (here.rfm_category_id = overall.rfm_category_id) AS same_segment,
       count(*) FILTER (here.recency_id = overall.recency_id) AS same_recency,
       count(*) FILTER (here.frequency_id = overall.frequency_id) AS same_frequency,
       count(*) FILTER (here.monetary_id = overall.monetary_id) AS same_monetary,
       count(*) FILTER (here.high_value AND overall.high_value) AS high_both,
       count(*) FILTER (here.high_value AND NOT overall.high_value) AS high_category_only,
       count(*) FILTER (NOT here.high_value AND overall.high_value) AS high_overall_only
FROM (${level1_runs}) AS here JOIN (${whole_base_run}) AS overall USING (date_id, customer_id)
GROUP BY ALL

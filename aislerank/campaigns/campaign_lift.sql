-- Each campaign's treated members against its controls.
SELECT * EXCLUDE (cost_per_contact), treated_buyers / treated - control_buyers / controls AS lift,
       (treated_nmv * controls - control_nmv * treated) / controls AS extra_nmv,
       extra_nmv / nullif(treated * cost_per_contact, 0) AS return_on_cost
FROM (
    SELECT campaign_id, cost_per_contact,
           count(*) FILTER (NOT is_control) AS treated, count(*) FILTER (is_control) AS controls,
           count(*) FILTER (bought AND NOT is_control) AS treated_buyers,
           count(*) FILTER (bought AND is_control) AS control_buyers,
           sum(nmv) FILTER (NOT is_control) AS treated_nmv,
           sum(nmv) FILTER (is_control) AS control_nmv
    FROM (${member_responses}) GROUP BY ALL
) WHERE treated > 0 AND controls > 0

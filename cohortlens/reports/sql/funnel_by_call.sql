WITH funnel AS (
  SELECT reservation_id, 1 AS funnel_match,
         max(coalesce(opportunity_flg, 0)) AS opportunity_ch, max(coalesce(ai_offer_count, 0)) AS ai_offer_ch,
         max(coalesce(enroll_count, 0)) AS sale_ch
  FROM sales_funnel
  WHERE interaction_channel = 'voice' AND business_unit IN ('solutions', 'mobility')
    AND product_group = 'Connected Home' AND event_date_cst BETWEEN DATE '2026-03-06' AND DATE '2026-03-20'
  GROUP BY reservation_id
)
SELECT * FROM funnel

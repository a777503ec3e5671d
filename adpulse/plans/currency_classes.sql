-- Managed or non-managed class of every currency.
SELECT currency_id, app_id,
       CASE WHEN callback_url ILIKE '%TAP_POINTS_CURRENCY%' THEN 'Managed' ELSE 'Non-managed' END AS currency_type
FROM currencies

-- threshold_sweep
SELECT t.threshold, r.reason AS match_reason, count(*) AS invoices, count(DISTINCT d.guest_code) AS guests
FROM decided d CROSS JOIN (SELECT unnest([30, 45, 60, 90, 120, 180, 365]) AS threshold) t
CROSS JOIN LATERAL (SELECT CASE
    WHEN lower(d.eff_t) = 'closed' AND d.balance_sessions = 0 AND d.inactive_days >= t.threshold THEN 'Fully Redeemed & Inactive'
    WHEN lower(d.eff_t) = 'active' AND d.inactive_days >= t.threshold THEN 'Active Package but Inactive' END AS reason) r
WHERE r.reason IS NOT NULL GROUP BY 1, 2

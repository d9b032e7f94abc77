-- inactive_days_histogram
SELECT CAST(30 * floor(inactive_days / 30) AS INTEGER) AS bucket_start, count(*) AS invoices,
       count(DISTINCT guest_code) AS guests, count(match_reason) AS flagged
FROM decided GROUP BY 1

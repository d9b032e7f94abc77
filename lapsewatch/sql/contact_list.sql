-- contact_list
SELECT guest_code, max(phone) AS phone, count(*) AS packages, max(inactive_days) AS max_inactive_days,
       array_to_string(list_sort(list_distinct(list(match_reason))), ', ') AS reasons
FROM decided WHERE match_reason IS NOT NULL GROUP BY guest_code

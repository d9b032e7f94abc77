-- mixed_null_balance_keys
SELECT guest_code, invoice_no, count(*) FILTER (WHERE balance_qty IS NULL) AS null_lines,
       count(balance_qty) AS known_lines, sum(balance_qty) AS balance_total
FROM clean_benefits WHERE invoice_no IS NOT NULL GROUP BY guest_code, invoice_no
HAVING count(*) FILTER (WHERE balance_qty IS NULL) > 0 AND count(balance_qty) > 0

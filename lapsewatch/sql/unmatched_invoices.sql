-- unmatched_invoices
SELECT d.guest_code, d.invoice_no,
       CASE WHEN d.invoice_no IS NULL OR NOT EXISTS (
           SELECT 1 FROM clean_benefits b WHERE b.guest_code = d.guest_code AND b.invoice_no = d.invoice_no)
            THEN 'no_lines' ELSE 'unreadable_balance' END AS cause
FROM decided d WHERE d.balance_sessions IS NULL

-- guest_category_summary
SELECT guest_code, categories, summary FROM full_summary

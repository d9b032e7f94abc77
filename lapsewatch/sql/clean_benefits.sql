-- clean_benefits
SELECT * FROM clean_benefits

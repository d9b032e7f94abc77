-- benefit_match_counts
SELECT * FROM benefit_counts

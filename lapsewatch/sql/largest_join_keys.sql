-- largest_join_keys
SELECT CAST(rank AS INTEGER) AS rank, guest_code, lines, share FROM (
    SELECT guest_code, count(*) AS lines, count(*) / (SELECT count(*) FROM clean_benefits) AS share,
           row_number() OVER (ORDER BY count(*) DESC, guest_code) AS rank
    FROM clean_benefits GROUP BY guest_code) WHERE rank <= 20

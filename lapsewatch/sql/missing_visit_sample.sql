-- missing_visit_sample
SELECT CAST(rank AS INTEGER) AS rank, guest_code, CAST(greatest(total - 15, 0) AS BIGINT) AS n_more FROM (
    SELECT guest_code, row_number() OVER (ORDER BY guest_code) AS rank, count(*) OVER () AS total
    FROM (SELECT DISTINCT guest_code FROM decided WHERE visit_date IS NULL)) WHERE rank <= 15

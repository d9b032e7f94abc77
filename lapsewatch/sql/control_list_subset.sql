-- control_list_subset
SELECT a, b, anb, bna, f, fnb, anb = 0 AND bna = 0 AS full_equal, fnb = 0 AS inactive_subset FROM (
    SELECT (SELECT count(*) FROM full_keys) AS a, (SELECT count(*) FROM register_keys) AS b,
           (SELECT count(*) FROM (SELECT * FROM full_keys EXCEPT SELECT * FROM register_keys)) AS anb,
           (SELECT count(*) FROM (SELECT * FROM register_keys EXCEPT SELECT * FROM full_keys)) AS bna,
           (SELECT count(*) FROM inactive_keys) AS f,
           (SELECT count(*) FROM (SELECT * FROM inactive_keys EXCEPT SELECT * FROM register_keys)) AS fnb)

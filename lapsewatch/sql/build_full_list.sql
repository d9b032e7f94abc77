-- build_full_list
SELECT * FROM full_list

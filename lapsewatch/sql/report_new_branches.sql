SELECT 'east' AS branch, * FROM (__WITH_EAST__ SELECT * FROM inactive_list)
UNION ALL
SELECT 'west' AS branch, * FROM (__WITH_WEST__ SELECT * FROM inactive_list)

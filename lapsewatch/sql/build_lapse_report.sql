-- inactivity_list on exports without NA words
__WITH_CLEANED__
SELECT * FROM inactive_list

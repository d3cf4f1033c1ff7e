SELECT cause, greatest(count(*) - 5, 0) AS n_train FROM complete_history GROUP BY cause

SELECT a.cause AS cause_a, b.cause AS cause_b, count(*) AS n_both,
       a.n_slots AS n_a, b.n_slots AS n_b
FROM slots a JOIN slots b USING (machine_id, slot)
WHERE a.cause < b.cause
GROUP BY ALL

SELECT *, n_both / (n_a + n_b - n_both) AS jaccard,
       n_both * (SELECT count(DISTINCT (machine_id, slot)) FROM slots) / (n_a * n_b) AS lift
FROM cause_pairs

WITH RECURSIVE links AS (
    SELECT unnest([cause_a, cause_b]) AS cause, unnest([cause_b, cause_a]) AS other
    FROM cause_pairs
    WHERE n_both >= 3 AND 20 * n_both >= n_a + n_b - n_both
), reachable AS (
    SELECT cause, cause AS member FROM errors
    UNION
    SELECT r.cause, l.other FROM reachable r JOIN links l ON l.cause = r.member
)
SELECT cause, min(member) AS family, count(*) AS family_size,
       (SELECT count(*) FROM links l WHERE l.cause = r.cause) AS n_links
FROM reachable r
GROUP BY cause

-- Every two different sets of `memberships` (set_id, member) that share a member, in both directions.
WITH sized AS (SELECT *, count(*) OVER (PARTITION BY set_id) AS size FROM memberships)
SELECT one.set_id AS a, other.set_id AS b, count(*) AS shared, one.size + other.size - count(*) AS either
FROM sized AS one
JOIN sized AS other ON other.member = one.member AND other.set_id <> one.set_id
GROUP BY one.set_id, other.set_id, one.size, other.size

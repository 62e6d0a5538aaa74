-- uses: case_memberships, profile_neighbours
WITH RECURSIVE reach(origin, profile_id) AS (
    SELECT profile_id, profile_id FROM profile_neighbours GROUP BY profile_id HAVING min(neighbour) = profile_id
    UNION
    SELECT origin, neighbour FROM reach JOIN profile_neighbours USING (profile_id)
)
SELECT DISTINCT profile_id, group_id, count(DISTINCT profile_id) OVER network AS group_size,
       count(DISTINCT case_id_inv) OVER network AS case_count
FROM (SELECT profile_id, min(origin) AS group_id FROM reach GROUP BY ALL) JOIN case_memberships USING (profile_id)
WINDOW network AS (PARTITION BY group_id)

-- uses: case_memberships, profile_neighbours
WITH RECURSIVE reached(profile_id, hops, nearest_reported_profile_id) USING KEY (profile_id) AS (
    SELECT DISTINCT profile_id, 0, profile_id FROM case_memberships WHERE is_reported
    UNION ALL
    SELECT neighbour, min(hops) + 1, min(nearest_reported_profile_id)
    FROM reached JOIN profile_neighbours USING (profile_id)
    WHERE neighbour NOT IN (SELECT profile_id FROM recurring.reached)
    GROUP BY neighbour
)
FROM (SELECT DISTINCT profile_id FROM case_memberships) LEFT JOIN reached USING (profile_id)

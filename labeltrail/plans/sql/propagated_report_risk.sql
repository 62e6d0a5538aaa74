-- Each repetition of the equations halves the error.
-- uses: case_memberships
WITH RECURSIVE risk(step, profile_id, own_risk, network_risk) AS (
    SELECT 0, profile_id, (count(*) FILTER (is_reported) + 1) / (count(*) + 2), 0.5::DOUBLE
    FROM case_memberships
    GROUP BY profile_id
    UNION ALL
    SELECT step + 1, profile_id, own_risk, (own_risk + avg(score)) / 2
    FROM (SELECT *, avg(network_risk) OVER (PARTITION BY case_id_inv) AS score
          FROM risk JOIN case_memberships USING (profile_id))
    WHERE step < 50
    GROUP BY step, profile_id, own_risk
)
SELECT profile_id, own_risk, network_risk FROM risk WHERE step = 50

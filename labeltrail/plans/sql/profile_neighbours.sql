-- Every two profiles that share a case, each profile with itself included.
-- uses: case_memberships
SELECT DISTINCT a.profile_id, b.profile_id AS neighbour
FROM case_memberships a JOIN case_memberships b USING (case_id_inv)

-- uses: investigation_base
FROM investigation_base WHERE is_externally_reported

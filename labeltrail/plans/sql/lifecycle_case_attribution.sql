-- uses: lifecycle_label_ids
WITH gathered AS (
    SELECT label_lifecycle_key, lifecycle_created_at::DATE AS born_on, origin_event_type = 'INSERT' AS observed,
           count(l.label_id) AS ids,
           list({case_id: dd_case_id, time: b.created_at} ORDER BY b.created_at, _sdc_extracted_at, b.id)
               FILTER (b.id IS NOT NULL) AS links
    FROM lifecycle_label_ids l LEFT JOIN case_bridge b ON b.label_id = l.label_id AND b._sdc_deleted_at IS NULL
    GROUP BY ALL
), sets AS (
    SELECT *, list_sort(list_distinct([x.case_id FOR x IN links])) AS cases,
           list_distinct([x.case_id FOR x IN links IF observed AND x.time::DATE = born_on]) AS same_day
    FROM gathered
)
SELECT label_lifecycle_key, len(cases) AS retained_case_association_count, cases AS retained_case_ids,
       links[1].case_id AS earliest_retained_case_association_id, links[1].time AS earliest_retained_case_bridge_date,
       len(same_day) AS same_day_case_count, if(len(same_day) = 1, same_day[1], NULL) AS candidate_origin_case_id,
       CASE WHEN ids = 0 THEN 'NO_LABEL_ID'
            WHEN NOT observed THEN 'ORIGIN_EVENT_NOT_OBSERVED'
            WHEN links IS NULL THEN 'NO_RETAINED_CASE_ASSOCIATION'
            WHEN len(same_day) = 0 THEN 'LATER_CASE_ASSOCIATION_ONLY'
            ELSE if(len(same_day) = 1, 'UNIQUE_SAME_DAY_CANDIDATE_ORIGIN', 'MULTIPLE_SAME_DAY_CASES')
       END AS case_attribution_status
FROM sets

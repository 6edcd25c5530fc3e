-- Per-subject activity behind the cohort statistics.
SELECT e.patient_id,
       CASE WHEN EXISTS (SELECT 1 FROM mortality m WHERE m.patient_id = e.patient_id)
            THEN 'dead' ELSE 'alive' END AS cohort,
       count(e.event_id) AS event_count,
       count(DISTINCT e.event_time) AS encounter_count,
       min(e.event_time) AS first_date,
       max(e.event_time) AS last_date,
       CAST(max(e.event_time) - min(e.event_time) AS INTEGER) AS record_days
FROM event_log e
GROUP BY e.patient_id

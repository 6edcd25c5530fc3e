-- Event and subject counts of every code in each cohort.
WITH t AS (
  SELECT e.patient_id, e.event_id,
         CASE WHEN EXISTS (SELECT 1 FROM mortality m WHERE m.patient_id = e.patient_id)
              THEN 'dead' ELSE 'alive' END AS cohort
  FROM event_log e WHERE e.event_id IS NOT NULL)
SELECT cohort, event_id,
       CASE WHEN starts_with(event_id, 'DIAG') THEN 'DIAG'
            WHEN starts_with(event_id, 'LAB') THEN 'LAB'
            WHEN starts_with(event_id, 'DRUG') THEN 'DRUG' END AS domain,
       count(*) AS event_count, count(DISTINCT patient_id) AS patient_count
FROM t GROUP BY cohort, event_id

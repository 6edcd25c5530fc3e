-- Events per subject: mean, least and greatest, per cohort.
WITH a AS (
  SELECT e.patient_id,
         CASE WHEN EXISTS (SELECT 1 FROM mortality m WHERE m.patient_id = e.patient_id)
              THEN 'dead' ELSE 'alive' END AS cohort,
         count(e.event_id) AS n
  FROM event_log e GROUP BY e.patient_id)
SELECT cohort, avg(n) AS avg_events, min(n) AS min_events, max(n) AS max_events
FROM a GROUP BY cohort

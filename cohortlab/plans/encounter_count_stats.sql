-- Distinct event dates per subject: mean, exact median, least and greatest, per cohort.
WITH a AS (
  SELECT e.patient_id,
         CASE WHEN EXISTS (SELECT 1 FROM mortality m WHERE m.patient_id = e.patient_id)
              THEN 'dead' ELSE 'alive' END AS cohort,
         count(DISTINCT e.event_time) AS n
  FROM event_log e GROUP BY e.patient_id)
SELECT cohort, avg(n) AS avg_encounters, quantile_cont(n, 0.5) AS median_encounters,
       min(n) AS min_encounters, max(n) AS max_encounters
FROM a GROUP BY cohort

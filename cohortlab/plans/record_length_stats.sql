-- Days from first to last dated event per subject: mean, exact median, least and greatest, per cohort.
WITH a AS (
  SELECT e.patient_id,
         CASE WHEN EXISTS (SELECT 1 FROM mortality m WHERE m.patient_id = e.patient_id)
              THEN 'dead' ELSE 'alive' END AS cohort,
         CAST(max(e.event_time) - min(e.event_time) AS INTEGER) AS d
  FROM event_log e GROUP BY e.patient_id)
SELECT cohort, avg(d) AS avg_days, quantile_cont(d, 0.5) AS median_days,
       min(d) AS min_days, max(d) AS max_days
FROM a WHERE d IS NOT NULL GROUP BY cohort

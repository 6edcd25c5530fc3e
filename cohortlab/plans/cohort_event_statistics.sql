-- All cohort statistics in long form (cohort, metric, value).
WITH a AS (
  SELECT e.patient_id,
         CASE WHEN EXISTS (SELECT 1 FROM mortality m WHERE m.patient_id = e.patient_id)
              THEN 'dead' ELSE 'alive' END AS cohort,
         count(e.event_id) AS n_events,
         count(DISTINCT e.event_time) AS n_dates,
         CAST(max(e.event_time) - min(e.event_time) AS INTEGER) AS d
  FROM event_log e GROUP BY e.patient_id),
s AS (
  SELECT cohort,
         avg(n_events) AS event_avg, min(n_events) AS event_min, max(n_events) AS event_max,
         avg(n_dates) AS encounter_avg, quantile_cont(n_dates, 0.5) AS encounter_median,
         min(n_dates) AS encounter_min, max(n_dates) AS encounter_max
  FROM a GROUP BY cohort),
r AS (
  SELECT cohort, avg(d) AS record_avg, quantile_cont(d, 0.5) AS record_median,
         min(d) AS record_min, max(d) AS record_max
  FROM a WHERE d IS NOT NULL GROUP BY cohort),
w AS (SELECT * FROM s JOIN r USING (cohort))
SELECT cohort, metric, CAST(value AS DOUBLE) AS value FROM (
SELECT cohort, CAST(event_avg AS DOUBLE) AS event_avg, CAST(event_min AS DOUBLE) AS event_min,
       CAST(event_max AS DOUBLE) AS event_max, CAST(encounter_avg AS DOUBLE) AS encounter_avg,
       CAST(encounter_median AS DOUBLE) AS encounter_median, CAST(encounter_min AS DOUBLE) AS encounter_min,
       CAST(encounter_max AS DOUBLE) AS encounter_max, CAST(record_avg AS DOUBLE) AS record_avg,
       CAST(record_median AS DOUBLE) AS record_median, CAST(record_min AS DOUBLE) AS record_min,
       CAST(record_max AS DOUBLE) AS record_max FROM w)
UNPIVOT (value FOR metric IN (event_avg, event_min, event_max, encounter_avg, encounter_median,
                              encounter_min, encounter_max, record_avg, record_median,
                              record_min, record_max))

-- Five most frequent codes per cohort and domain, ties to the smaller code.
WITH t AS (
  SELECT e.event_id,
         CASE WHEN EXISTS (SELECT 1 FROM mortality m WHERE m.patient_id = e.patient_id)
              THEN 'dead' ELSE 'alive' END AS cohort
  FROM event_log e),
f AS (
  SELECT cohort, event_id,
         CASE WHEN starts_with(event_id, 'DIAG') THEN 'DIAG'
              WHEN starts_with(event_id, 'LAB') THEN 'LAB'
              WHEN starts_with(event_id, 'DRUG') THEN 'DRUG' END AS domain,
         count(*) AS event_count
  FROM t GROUP BY cohort, event_id),
r AS (
  SELECT *, row_number() OVER (PARTITION BY cohort, domain ORDER BY event_count DESC, event_id) AS rank
  FROM f WHERE domain IS NOT NULL)
SELECT cohort, domain, CAST(rank AS INTEGER) AS rank, event_id, event_count FROM r WHERE rank <= 5

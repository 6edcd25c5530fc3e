-- Every event with label and signed days to the index date.
WITH d AS (
  SELECT patient_id, min(death_date) AS death_date FROM mortality WHERE label = 1 GROUP BY patient_id),
l AS (SELECT patient_id, max(event_time) AS last_event FROM event_log GROUP BY patient_id),
ix AS (
  SELECT l.patient_id, CAST(CASE WHEN d.death_date IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS label,
         d.death_date, COALESCE(CAST(d.death_date - INTERVAL 30 DAY AS DATE), l.last_event) AS index_date
  FROM l LEFT JOIN d USING (patient_id)),
al AS (
  SELECT e.patient_id, e.event_id, e.value, ix.label,
         CAST(datediff('day', e.event_time, ix.index_date) AS INTEGER) AS time_difference
  FROM event_log e JOIN ix USING (patient_id)),
w AS (
  SELECT * FROM al
  WHERE value IS NOT NULL AND NOT isnan(value) AND time_difference BETWEEN 0 AND 2000),
c AS (SELECT patient_id, event_id, count(*) AS feature_value FROM w GROUP BY patient_id, event_id),
v AS (
  SELECT event_id, CAST(row_number() OVER (ORDER BY event_id) - 1 AS INTEGER) AS idx
  FROM (SELECT DISTINCT event_id FROM c)),
ic AS (SELECT c.patient_id, v.idx, c.feature_value FROM c JOIN v USING (event_id)),
nf AS (
  SELECT patient_id, idx, feature_value / max(feature_value) OVER (PARTITION BY idx) AS value FROM ic),
ps AS (
  SELECT nf.patient_id, ix.label, (SELECT CAST(count(*) AS INTEGER) FROM v) AS size,
         list(nf.idx ORDER BY nf.idx) AS indices, list(nf.value ORDER BY nf.idx) AS values,
         CAST(ix.label AS VARCHAR) || ' ' ||
           string_agg(printf('%d:%.6f', nf.idx, round(nf.value, 6)), ' ' ORDER BY nf.idx) AS line
  FROM nf JOIN ix USING (patient_id) GROUP BY nf.patient_id, ix.label),
sp AS (
  SELECT patient_id,
         CAST(('0x' || substr(md5('6505:' || patient_id), 1, 8))::UBIGINT AS DOUBLE) / 4294967296.0 AS draw
  FROM ps)
SELECT * FROM al

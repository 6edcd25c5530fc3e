-- ICD-9 categories of training rows numbered by first appearance.
WITH tr AS (
  SELECT d.* FROM diagnoses_icd d
  WHERE d.subject_id IN (SELECT subject_id FROM icu_mortality WHERE split = 'train')),
cat AS (SELECT CASE WHEN starts_with(icd9_code, 'E') THEN substr(icd9_code, 1, 4) ELSE substr(icd9_code, 1, 3) END AS category, row_id FROM tr WHERE icd9_code IS NOT NULL),
voc AS (
  SELECT category, CAST(row_number() OVER (ORDER BY min(row_id), category) - 1 AS INTEGER) AS idx
  FROM cat GROUP BY category),
vc AS (
  SELECT d.hadm_id, list(v.idx ORDER BY d.row_id) AS codes
  FROM diagnoses_icd d JOIN voc v ON v.category = CASE WHEN starts_with(d.icd9_code, 'E') THEN substr(d.icd9_code, 1, 4) ELSE substr(d.icd9_code, 1, 3) END
  WHERE d.icd9_code IS NOT NULL GROUP BY d.hadm_id),
seq AS (
  SELECT a.subject_id, list(coalesce(vc.codes, CAST([] AS INTEGER[])) ORDER BY a.admittime, a.hadm_id) AS visits
  FROM admissions a LEFT JOIN vc USING (hadm_id) GROUP BY a.subject_id),
vs AS (SELECT s.subject_id, m.mortality, m.split, s.visits FROM seq s LEFT JOIN icu_mortality m USING (subject_id))
SELECT * FROM voc

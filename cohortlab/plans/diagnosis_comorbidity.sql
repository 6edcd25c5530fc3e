-- Overlap and order of diagnosis categories within subjects.
WITH firsts AS (
  SELECT a.subject_id, CASE WHEN starts_with(d.icd9_code, 'E') THEN substr(d.icd9_code, 1, 4) ELSE substr(d.icd9_code, 1, 3) END AS category,
         min(a.admittime) AS first_time
  FROM diagnoses_icd d JOIN admissions a USING (hadm_id) WHERE d.icd9_code IS NOT NULL GROUP BY 1, 2),
totals AS (SELECT category, count(*) AS n FROM firsts GROUP BY category),
pairs AS (
  SELECT a.category AS category_a, b.category AS category_b, count(*) AS subjects,
         count(*) FILTER (a.first_time < b.first_time) AS a_first, count(*) FILTER (a.first_time > b.first_time) AS b_first
  FROM firsts a JOIN firsts b ON a.subject_id = b.subject_id AND a.category < b.category GROUP BY 1, 2)
SELECT category_a, category_b, subjects, a_first, b_first, subjects / (ta.n + tb.n - subjects) AS jaccard
FROM pairs JOIN totals ta ON ta.category = category_a JOIN totals tb ON tb.category = category_b

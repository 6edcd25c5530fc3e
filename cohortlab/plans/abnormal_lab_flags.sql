-- Lab records flagged by the diabetes thresholds.
WITH med AS (
  SELECT member_id AS patient_id, 'med' AS domain, lower(drug_name) AS code,
         CASE WHEN regexp_matches(order_date, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$') THEN timezone('UTC', TRY_CAST(order_date AS TIMESTAMPTZ)) END AS ts, CAST(NULL AS DOUBLE) AS value
  FROM med_orders),
lab AS (
  SELECT * FROM (
    SELECT member_id AS patient_id, 'lab' AS domain, lower(result_name) AS code,
           CASE WHEN regexp_matches(date_resulted, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$') THEN timezone('UTC', TRY_CAST(date_resulted AS TIMESTAMPTZ)) END AS ts,
           TRY_CAST(replace(numeric_result, ',', '') AS DOUBLE) AS value
    FROM lab_results WHERE numeric_result IS NOT NULL AND numeric_result <> '')
  WHERE value IS NOT NULL AND NOT isnan(value)),
dx AS (
  SELECT e.member_id AS patient_id, 'dx' AS domain, d.code,
         CASE WHEN regexp_matches(e.encounter_datetime, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$') THEN timezone('UTC', TRY_CAST(e.encounter_datetime AS TIMESTAMPTZ)) END AS ts, CAST(NULL AS DOUBLE) AS value
  FROM encounters e JOIN encounter_dx d ON e.encounter_id = d.encounter_id WHERE d.code IS NOT NULL),
rec AS (SELECT * FROM med UNION ALL SELECT * FROM lab UNION ALL SELECT * FROM dx),
flags AS (
  SELECT *, CASE
      WHEN code IN ('hba1c', 'hemoglobin a1c') THEN value >= 6.0
      WHEN code IN ('fasting glucose', 'fasting blood glucose', 'fasting plasma glucose') THEN value >= 110
      WHEN code IN ('glucose', 'glucose, serum') THEN value > 110
      ELSE false END AS abnormal
  FROM lab),
agg AS (
  SELECT patient_id,
         coalesce(bool_or(domain = 'dx' AND code IN ('250.01', '250.03', '250.11', '250.13', '250.21', '250.23', '250.31', '250.33', '250.41', '250.43', '250.51', '250.53', '250.61', '250.63', '250.71', '250.73', '250.81', '250.83', '250.91', '250.93')), false) AS t1dx,
         coalesce(bool_or(domain = 'dx' AND code IN ('250.00', '250.02', '250.2', '250.22', '250.3', '250.32', '250.4', '250.42', '250.5', '250.52', '250.6', '250.62', '250.7', '250.72', '250.8', '250.82', '250.9', '250.92')), false) AS t2dx,
         coalesce(bool_or(domain = 'med' AND code IN ('lantus', 'insulin glargine', 'insulin aspart', 'insulin detemir', 'insulin lente', 'insulin nph', 'insulin reg', 'insulin,ultralente')), false) AS t1med,
         coalesce(bool_or(domain = 'med' AND code IN ('chlorpropamide', 'diabinese', 'diabanase', 'diabinase', 'glipizide', 'glucotrol', 'glucotrol xl', 'glucatrol ', 'glyburide', 'micronase', 'glynase', 'diabetamide', 'diabeta', 'glimepiride', 'amaryl', 'repaglinide', 'prandin', 'nateglinide', 'metformin', 'rosiglitazone', 'pioglitazone', 'acarbose', 'miglitol', 'sitagliptin', 'exenatide', 'tolazamide', 'acetohexamide', 'troglitazone', 'tolbutamide', 'avandia', 'actos')), false) AS t2med,
         min(CASE WHEN domain = 'med' AND code IN ('lantus', 'insulin glargine', 'insulin aspart', 'insulin detemir', 'insulin lente', 'insulin nph', 'insulin reg', 'insulin,ultralente') THEN ts END) AS first1,
         min(CASE WHEN domain = 'med' AND code IN ('chlorpropamide', 'diabinese', 'diabanase', 'diabinase', 'glipizide', 'glucotrol', 'glucotrol xl', 'glucatrol ', 'glyburide', 'micronase', 'glynase', 'diabetamide', 'diabeta', 'glimepiride', 'amaryl', 'repaglinide', 'prandin', 'nateglinide', 'metformin', 'rosiglitazone', 'pioglitazone', 'acarbose', 'miglitol', 'sitagliptin', 'exenatide', 'tolazamide', 'acetohexamide', 'troglitazone', 'tolbutamide', 'avandia', 'actos') THEN ts END) AS first2,
         coalesce(bool_or(domain = 'dx' AND (starts_with(code, '250.') OR code IN ('790.21', '790.22', '790.2', '790.29', '648.81', '648.82', '648.83', '648.84', '648.0', '648.00', '648.01', '648.02', '648.03', '648.04', '791.5', '277.7', 'V77.1', '256.4'))), false) AS related
  FROM rec GROUP BY patient_id),
normal AS (SELECT DISTINCT patient_id FROM flags WHERE contains(code, 'glucose') AND NOT abnormal),
cases AS (
  SELECT patient_id, CASE WHEN NOT t1med THEN 'a' WHEN NOT t2med THEN 'b' WHEN first2 < first1 THEN 'c' END AS path
  FROM agg WHERE NOT t1dx AND t2dx),
controls AS (SELECT patient_id FROM normal JOIN agg USING (patient_id) WHERE NOT related),
pheno AS (
  SELECT a.patient_id,
         CAST(CASE WHEN c.path IS NOT NULL THEN 1 WHEN k.patient_id IS NOT NULL THEN 2 ELSE 3 END AS INTEGER) AS label,
         c.path
  FROM agg a LEFT JOIN cases c ON a.patient_id = c.patient_id AND c.path IS NOT NULL
  LEFT JOIN controls k ON a.patient_id = k.patient_id),
feat AS (
  SELECT patient_id, domain, code, CAST(count(*) AS DOUBLE) AS value FROM rec WHERE domain IN ('dx', 'med')
  GROUP BY patient_id, domain, code
  UNION ALL
  SELECT patient_id, domain, code, avg(value) FROM rec WHERE domain = 'lab' GROUP BY patient_id, domain, code),
cf AS (SELECT DISTINCT list_name, lower(entry) AS entry FROM code_filters WHERE entry IS NOT NULL),
ff AS (
  SELECT f.* FROM feat f WHERE EXISTS (
    SELECT 1 FROM cf WHERE cf.entry = lower(f.code)
      AND cf.list_name = CASE f.domain WHEN 'dx' THEN 'icd9' WHEN 'med' THEN 'med' ELSE 'lab' END))
SELECT patient_id, code, ts, value, abnormal FROM flags

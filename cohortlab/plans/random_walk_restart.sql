-- Ten listed patients with the highest walk score from patient 100000.
WITH RECURSIVE med AS (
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
      AND cf.list_name = CASE f.domain WHEN 'dx' THEN 'icd9' WHEN 'med' THEN 'med' ELSE 'lab' END)),
lat AS (
  SELECT patient_id, domain, code, ts, value, record_count FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_id, domain, code
                                 ORDER BY ts DESC NULLS LAST, value DESC NULLS LAST) AS rn,
           count(*) OVER (PARTITION BY patient_id, domain, code) AS record_count
    FROM rec) WHERE rn = 1),
lp AS (
  SELECT TRY_CAST(subject_id AS BIGINT) AS vertex_id, 'patient' AS kind, subject_id AS key FROM patients
  WHERE TRY_CAST(subject_id AS BIGINT) IS NOT NULL),
mx AS (
  SELECT coalesce(max(i), 0) AS m FROM (
    SELECT vertex_id AS i FROM lp UNION ALL SELECT TRY_CAST(patient_id AS BIGINT) FROM rec)),
cv AS (SELECT DISTINCT CASE domain WHEN 'lab' THEN 'lab' WHEN 'med' THEN 'medication' ELSE 'diagnostic' END AS kind, code AS key FROM rec WHERE code IS NOT NULL),
cvn AS (
  SELECT CAST((SELECT m FROM mx) + row_number() OVER (
           ORDER BY CASE kind WHEN 'lab' THEN 0 WHEN 'medication' THEN 1 ELSE 2 END, key) AS BIGINT) AS vertex_id,
         kind, key
  FROM cv),
vx AS (SELECT * FROM lp UNION ALL SELECT * FROM cvn),
le AS (
  SELECT TRY_CAST(l.patient_id AS BIGINT) AS pid, c.vertex_id AS cid, c.kind, l.ts, l.value
  FROM lat l JOIN cvn c ON c.kind = CASE l.domain WHEN 'lab' THEN 'lab' WHEN 'med' THEN 'medication' ELSE 'diagnostic' END AND c.key = l.code),
ed AS (
  SELECT pid AS src, cid AS dst, kind, ts, value FROM le
  UNION ALL SELECT cid, pid, kind, ts, value FROM le),
nb AS (SELECT src AS vertex_id, list_sort(list_distinct(list(dst))) AS neighbors FROM ed GROUP BY src),
allv AS (
  SELECT vertex_id, kind FROM vx
  UNION ALL SELECT DISTINCT src, 'patient' FROM ed WHERE src NOT IN (SELECT vertex_id FROM vx)),
pe AS (
  SELECT e.src AS patient, e.dst AS code FROM ed e
  WHERE e.dst IN (SELECT vertex_id FROM cvn) AND e.src IN (SELECT vertex_id FROM lp)),
pdeg AS (SELECT patient, count(*) AS degree FROM pe GROUP BY patient),
pairs AS (
  SELECT a.patient AS a, b.patient AS b, count(*) AS shared
  FROM pe a JOIN pe b ON a.code = b.code AND a.patient < b.patient GROUP BY a.patient, b.patient),
jp AS (
  SELECT a AS src, b AS dst, shared / (da.degree + db.degree - shared) AS similarity
  FROM pairs JOIN pdeg da ON da.patient = a JOIN pdeg db ON db.patient = b),
q AS (SELECT code FROM pe WHERE patient = 100000),
dq AS (SELECT coalesce((SELECT degree FROM pdeg WHERE patient = 100000), 0) AS d),
js AS (
  SELECT l.vertex_id AS patient_id,
         coalesce(coalesce(i.n, 0) / NULLIF((SELECT d FROM dq) + coalesce(p.degree, 0) - coalesce(i.n, 0), 0), 0.0)
           AS similarity
  FROM lp l
  LEFT JOIN (SELECT patient, count(*) AS n FROM pe WHERE code IN (SELECT code FROM q) GROUP BY patient) i
    ON i.patient = l.vertex_id
  LEFT JOIN pdeg p ON p.patient = l.vertex_id
  WHERE l.vertex_id <> 100000),
jtop AS (
  SELECT CAST(row_number() OVER (ORDER BY similarity DESC, patient_id) AS INTEGER) AS rank, patient_id, similarity
  FROM js QUALIFY rank <= 10),
dg AS (SELECT src AS v, count(*) AS degree FROM ed GROUP BY src),
walk(step, v, r) AS (
  SELECT 0, CAST(100000 AS BIGINT), CAST(1.0 AS DOUBLE)
  UNION ALL
  SELECT step, v, sum(r) FROM (
    SELECT w.step + 1 AS step, e.dst AS v, 0.85 * w.r / dg.degree AS r
    FROM walk w JOIN ed e ON e.src = w.v JOIN dg ON dg.v = w.v WHERE w.step < 100
    UNION ALL
    SELECT DISTINCT step + 1, CAST(100000 AS BIGINT), 0.15 FROM walk WHERE step < 100)
  GROUP BY step, v),
rk AS (
  SELECT l.vertex_id AS patient_id, coalesce(f.r, 0.0) AS score
  FROM lp l LEFT JOIN (SELECT v, r FROM walk WHERE step = 100) f ON f.v = l.vertex_id
  WHERE l.vertex_id <> 100000),
rtop AS (
  SELECT CAST(row_number() OVER (ORDER BY round(score, 10) DESC, patient_id) AS INTEGER) AS rank, patient_id, score
  FROM rk QUALIFY rank <= 10)
SELECT * FROM rtop

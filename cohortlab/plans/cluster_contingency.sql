-- EEG class counts per cluster of the updated centres.
WITH s AS (SELECT signal_id, y, CAST([x1, x2, x3, x4, x5, x6, x7, x8, x9, x10, x11, x12, x13, x14, x15, x16, x17, x18, x19, x20, x21, x22, x23, x24, x25, x26, x27, x28, x29, x30, x31, x32, x33, x34, x35, x36, x37, x38, x39, x40, x41, x42, x43, x44, x45, x46, x47, x48, x49, x50, x51, x52, x53, x54, x55, x56, x57, x58, x59, x60, x61, x62, x63, x64, x65, x66, x67, x68, x69, x70, x71, x72, x73, x74, x75, x76, x77, x78, x79, x80, x81, x82, x83, x84, x85, x86, x87, x88, x89, x90, x91, x92, x93, x94, x95, x96, x97, x98, x99, x100, x101, x102, x103, x104, x105, x106, x107, x108, x109, x110, x111, x112, x113, x114, x115, x116, x117, x118, x119, x120, x121, x122, x123, x124, x125, x126, x127, x128, x129, x130, x131, x132, x133, x134, x135, x136, x137, x138, x139, x140, x141, x142, x143, x144, x145, x146, x147, x148, x149, x150, x151, x152, x153, x154, x155, x156, x157, x158, x159, x160, x161, x162, x163, x164, x165, x166, x167, x168, x169, x170, x171, x172, x173, x174, x175, x176, x177, x178] AS DOUBLE[]) AS v FROM eeg_signals),
init AS (SELECT CAST(row_number() OVER (ORDER BY signal_id) - 1 AS INTEGER) AS cluster, v AS c
         FROM (SELECT * FROM s ORDER BY signal_id LIMIT 3)),
d0 AS (
  SELECT s.signal_id, s.y, s.v, i.cluster,
         row_number() OVER (PARTITION BY s.signal_id ORDER BY list_sum(list_transform(
           list_zip(s.v, i.c), lambda p: (p[1] - p[2]) * (p[1] - p[2]))), i.cluster) AS r
  FROM s CROSS JOIN init i),
a0 AS (SELECT signal_id, y, v, cluster FROM d0 WHERE r = 1),
j AS (SELECT CAST(unnest(range(1, 179)) AS INTEGER) AS j),
sums AS (
  SELECT a0.cluster, j.j, sum(a0.v[j.j]) AS s, count(*) AS m FROM a0 CROSS JOIN j GROUP BY a0.cluster, j.j),
upd AS (
  SELECT i.cluster, 0.5 + coalesce(max(sums.m), 0) AS weight,
         list((i.c[j.j] * 0.5 + coalesce(sums.s, 0)) / (0.5 + coalesce(sums.m, 0)) ORDER BY j.j) AS center
  FROM init i CROSS JOIN j LEFT JOIN sums ON sums.cluster = i.cluster AND sums.j = j.j
  GROUP BY i.cluster),
d1 AS (
  SELECT s.signal_id, s.y, u.cluster,
         row_number() OVER (PARTITION BY s.signal_id ORDER BY list_sum(list_transform(
           list_zip(s.v, u.center), lambda p: (p[1] - p[2]) * (p[1] - p[2]))), u.cluster) AS r
  FROM s CROSS JOIN upd u),
a1 AS (SELECT signal_id, y, cluster FROM d1 WHERE r = 1),
ct AS (SELECT cluster, y AS class, count(*) AS count FROM a1 GROUP BY cluster, y)
SELECT * FROM ct

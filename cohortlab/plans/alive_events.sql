-- Events of subjects never listed in mortality.
SELECT e.patient_id, e.event_id, e.event_time
FROM event_log e
WHERE NOT EXISTS (SELECT 1 FROM mortality m WHERE m.patient_id = e.patient_id)

-- Events of subjects listed in mortality, each event once.
SELECT e.patient_id, e.event_id, e.event_time
FROM event_log e
WHERE EXISTS (SELECT 1 FROM mortality m WHERE m.patient_id = e.patient_id)

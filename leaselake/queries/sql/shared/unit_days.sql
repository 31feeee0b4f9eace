-- Each key's last-loaded row on each day.
SELECT *
FROM unit_history JOIN {{shared/stored_days}} USING (ingested_at)
WHERE unit_id IN (SELECT max(unit_id) FROM unit_history GROUP BY id, unit_no, ingested_at)

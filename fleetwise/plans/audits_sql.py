"""Reference SQL (DuckDB dialect) for the data-quality audits; tests compare the Spark jobs with it."""

SNAPSHOT_DUPLICATE_VEHICLE_DAYS_SQL = """
SELECT id, date, COUNT(*) AS n_rows, COUNT(DISTINCT v) AS n_distinct_rows,
       COUNT(DISTINCT loaded_at) AS n_loads,
       COUNT(DISTINCT vehicle_status_name) + MAX(CASE WHEN vehicle_status_name IS NULL THEN 1 ELSE 0 END)
           AS n_statuses
FROM (SELECT *, vehicle_snapshots AS v FROM vehicle_snapshots) t
GROUP BY id, date HAVING COUNT(*) >= 2
"""

LOCATION_KEY_AUDIT_SQL = """
SELECT 'duplicate_key' AS issue, group_id, COUNT(*) AS n_rows
FROM depot_locations WHERE group_id IS NOT NULL GROUP BY group_id HAVING COUNT(*) >= 2
UNION ALL
SELECT 'unmatched', s.group_id, COUNT(*)
FROM vehicle_snapshots s
WHERE NOT EXISTS (SELECT 1 FROM depot_locations l WHERE l.group_id = s.group_id)
GROUP BY s.group_id
"""

SEGMENT_KEY_COLLISIONS_SQL = """
SELECT lower(customer) AS customer_key, country, COUNT(*) AS n_rows, COUNT(DISTINCT segment) AS n_segments
FROM customer_segments WHERE customer IS NOT NULL AND country IS NOT NULL
GROUP BY lower(customer), country HAVING COUNT(*) >= 2
"""

ASSIGNMENT_ANOMALIES_SQL = """
SELECT assignment_id, vehicle_id, null_contact, null_current, open_not_current, same_day,
       ends_before_start, repeated
FROM (
    SELECT assignment_id, vehicle_id,
           contact_id IS NULL AS null_contact,
           "current" IS NULL AS null_current,
           NOT COALESCE("current", FALSE) AND ended_at IS NULL AS open_not_current,
           COALESCE(ended_at IS NOT NULL AND CAST(ended_at AS DATE) = CAST(created_at AS DATE), FALSE) AS same_day,
           COALESCE(ended_at < created_at, FALSE) AS ends_before_start,
           COUNT(*) OVER (PARTITION BY assignment_id, vehicle_id, contact_id, created_at, started_at, ended_at,
                                       "current", updated_at) > 1 AS repeated
    FROM vehicle_assignments
) t
WHERE null_contact OR null_current OR open_not_current OR same_day OR ends_before_start OR repeated
"""

SNAPSHOT_ASSIGNMENT_MISMATCH_SQL = """
SELECT id, date, vehicle_assignment_id,
       CASE WHEN NOT EXISTS (SELECT 1 FROM vehicle_assignments a WHERE a.assignment_id = s.vehicle_assignment_id)
                THEN 'unknown_assignment'
            WHEN NOT EXISTS (SELECT 1 FROM vehicle_assignments a
                             WHERE a.assignment_id = s.vehicle_assignment_id AND a.vehicle_id = s.id)
                THEN 'other_vehicle'
            ELSE 'other_contact' END AS issue
FROM vehicle_snapshots s
WHERE vehicle_assignment_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM vehicle_assignments a
                  WHERE a.assignment_id = s.vehicle_assignment_id AND a.vehicle_id = s.id
                    AND a.contact_id IS NOT DISTINCT FROM s.contact_id)
"""

SNAPSHOT_LOAD_LATENCY_SQL = """
SELECT date, COUNT(*) AS n_rows,
       COUNT(*) FILTER (WHERE CAST(loaded_at AS DATE) - date > 1) AS n_late,
       CAST(MAX(CAST(loaded_at AS DATE) - date) AS INTEGER) AS max_delay_days,
       COUNT(DISTINCT id) AS n_vehicles
FROM vehicle_snapshots GROUP BY date
"""

SNAPSHOT_NAME_COLLISIONS_SQL = """
SELECT name, COUNT(DISTINCT id) AS n_vehicles, COUNT(*) AS n_rows, MIN(date) AS first_date, MAX(date) AS last_date
FROM vehicle_snapshots WHERE name IS NOT NULL GROUP BY name HAVING COUNT(DISTINCT id) >= 2
"""

WITH RECURSIVE descent AS (
    SELECT org_id, org_id AS top_id, parent_id IS NULL AS rooted, 0 AS depth
    FROM org_units WHERE parent_id IS NULL OR parent_id NOT IN (SELECT org_id FROM org_units)
    UNION ALL
    SELECT child.org_id, top_id, rooted, depth + 1
    FROM descent JOIN org_units child ON child.parent_id = descent.org_id
)
SELECT unit.org_id, nullif(trim(unit.org_name, ' '), '') AS org_name, unit.parent_id,
       nullif(trim(parent.org_name, ' '), '') AS parent_name,
       CASE WHEN rooted THEN 'ok' WHEN NOT rooted THEN 'orphan' ELSE 'cycle' END AS tree_state,
       CASE WHEN rooted THEN top_id END AS root_id, CASE WHEN rooted THEN depth END AS depth,
       (SELECT count(*) FROM outlets WHERE outlets.org_id = unit.org_id) AS n_outlets
FROM org_units unit
LEFT JOIN org_units parent ON parent.org_id = unit.parent_id
LEFT JOIN descent ON descent.org_id = unit.org_id

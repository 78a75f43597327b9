-- Projects created before 2026 closed with zero budget.
SELECT project, creationtime, owner,
       CASE WHEN creationtime < TIMESTAMP '2026-01-01 00:00:00' THEN 0.0 ELSE budget END AS budget,
       CASE WHEN creationtime < TIMESTAMP '2026-01-01 00:00:00' THEN 'closed' ELSE phase END AS phase
FROM src_projects

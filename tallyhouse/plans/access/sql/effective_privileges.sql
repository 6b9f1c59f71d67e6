WITH RECURSIVE memberships AS (
    SELECT grantee, role_name FROM grant_log WHERE role_name IS NOT NULL
    GROUP BY ALL HAVING arg_max(action, seq) = 'GRANT'
), singles AS (
    SELECT seq, action, grantee, object_name,
           unnest(if(privilege = 'ALL', ['SELECT', 'INSERT', 'UPDATE', 'DELETE'], [privilege]))
               AS privilege
    FROM grant_log
    WHERE role_name IS NULL AND object_name IS NOT NULL AND grant_log.privilege IS NOT NULL
), held (principal, object_name, privilege, hops) USING KEY (principal, object_name, privilege) AS (
    SELECT grantee, object_name, privilege, 0 FROM singles
    GROUP BY ALL HAVING arg_max(action, seq) = 'GRANT'
    UNION ALL
    SELECT DISTINCT grantee, newest.object_name, newest.privilege, newest.hops + 1
    FROM held newest
    JOIN memberships ON role_name = newest.principal
    ANTI JOIN recurring.held known ON known.principal = grantee
        AND known.object_name = newest.object_name AND known.privilege = newest.privilege
)
SELECT * FROM held

-- Each pattern meets every pattern that lacks one of its events; the empty one is in all sessions.
-- uses: exit_sequences
WITH parts AS (
    SELECT pattern AS part, exits AS part_exits, sessions AS part_sessions FROM exit_sequences
    UNION
    SELECT [], round(exits / exit_share)::BIGINT, round(sessions * lift / exit_share)::BIGINT
    FROM exit_sequences
), shortened AS (
    SELECT *, unnest([pattern[:n] || pattern[n + 2:] FOR n IN range(len(pattern))]) AS part
    FROM exit_sequences
), compared AS (
    SELECT *, part_exits / part_sessions AS rate,
        coalesce((exits - sessions * rate) / sqrt(nullif(
            sessions * rate * (1 - rate) * (part_sessions - sessions)
                / nullif(part_sessions - 1, 0), 0)), 0) AS own_z
    FROM shortened JOIN parts USING (part)
), absorbed AS (
    SELECT DISTINCT part AS pattern, true AS is_absorbed FROM compared WHERE exits = part_exits
)
SELECT pattern, exits, sessions, exits / sessions AS exit_rate, max(rate) AS part_rate,
    min(own_z) AS z,
    z >= sqrt(2 * ln((SELECT greatest(count(*), 1) FROM exit_sequences) / 0.05)) AS signal,
    is_absorbed IS NULL AS closed
FROM compared LEFT JOIN absorbed USING (pattern)
GROUP BY pattern, exits, sessions, is_absorbed

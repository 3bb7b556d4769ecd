WITH RECURSIVE turns AS (
    SELECT conv_id, turn, coalesce(role, '') AS role, coalesce(text, '') AS text,
        dense_rank() OVER (ORDER BY conv_id) AS conversation,
        row_number() OVER (PARTITION BY conv_id ORDER BY turn NULLS FIRST, coalesce(role, ''), coalesce(text, '')) AS place
    FROM conversations
), judged AS (
    SELECT *,
        CASE
            WHEN NOT regexp_matches(text, '[^\x20\x09-\x0D]') THEN 'blank'
            WHEN place > min(place) OVER (PARTITION BY conversation, role, text) THEN 'duplicate'
            WHEN NOT regexp_matches(text, '[.!?][\x20\x09-\x0D]*$') THEN 'truncated'
            ELSE 'none'
        END AS fault,
        lag(role[1]) OVER (PARTITION BY conversation ORDER BY place) || role[1] NOT IN ('su', 'ua', 'au') AS is_illegal
    FROM turns
), inserts(last, inserted, added, reached) AS (
    -- After each last initial: the turns that may be inserted, and the last initial then.
    SELECT last, length(added), [if(initial = 'u', 'user:', 'assistant:') FOR initial IN regexp_extract_all(added, '.')],
        right(last || added, 1)
    FROM (SELECT last, left(if(last = 'u', 'au', 'ua'), unnest([0, 1, 2])) AS added FROM unnest(['', 's', 'u', 'a']) t(last))
), repairs AS (
    -- For each last initial before a turn, the best repair from that turn to the end.
    SELECT conversation, count(*) + 1 AS place, last,
        {'cost': 2 * inserted, 'audit': repeat('I', inserted), 'lines': added} AS best
    FROM turns JOIN inserts ON inserted = CASE last WHEN 's' THEN 2 WHEN 'u' THEN 1 ELSE 0 END
    GROUP BY conversation, last, inserted, added
    UNION ALL
    SELECT o.conversation, o.place, o.last, min({
        'cost': 2 * inserted + if(edit = 'D', 3, if(edit = 'R', 2, 0) + if(fault = 'truncated', 1, 0)) + best.cost,
        'audit': repeat('I', inserted) || edit || best.audit,
        'lines': added || if(edit = 'D', [], [new_role || ':' || text]) || best.lines
    })
    FROM (
        SELECT *, if(reached = 'u', 'assistant', 'user') AS wanted, if(edit = 'R', wanted, role) AS new_role
        FROM judged, inserts, unnest(['D', 'K', 'R']) t(edit)
    ) o
    JOIN repairs r ON r.conversation = o.conversation AND r.place = o.place + 1
        AND r.last = if(edit = 'D', reached, new_role[1])
    WHERE edit = 'D' OR fault IN ('none', 'truncated') AND (new_role[1] = wanted[1] OR reached = '' AND new_role[1] = 's')
    GROUP BY ALL
)
SELECT
    conv_id,
    try_cast(coalesce(max(turn)::HUGEINT - min(turn) + 1 - count(DISTINCT turn), 0) AS BIGINT) AS gaps,
    count(*) FILTER (fault = 'blank') AS blank,
    count(*) FILTER (fault = 'duplicate') AS duplicate,
    count(*) FILTER (fault = 'truncated') AS truncated,
    count(*) FILTER (is_illegal) AS illegal,
    any_value(best.cost) AS cost,
    any_value(best.audit) AS audit,
    sha256(coalesce(array_to_string(any_value(best.lines), chr(10)), '')) AS repaired_sha256
FROM judged j JOIN repairs r ON r.conversation = j.conversation AND r.place = 1 AND r.last = ''
GROUP BY conv_id

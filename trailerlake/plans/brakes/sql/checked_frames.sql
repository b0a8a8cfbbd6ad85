-- Each frame once, with its brake text and the first test that it fails.
SELECT *, try(decode(unhex(payload[31:98]))) AS brake_text,
       CASE WHEN payload IS NULL OR payload[1:4] <> '01FD' THEN 'OTHER_TYPE'
            WHEN coalesce(software_version, '')
                 NOT IN ('41603828', '41314328', '41603833', '41314333', '41603844')
                THEN 'OTHER_FIRMWARE'
            WHEN length(payload) % 2 = 1 OR regexp_matches(payload, '[^[:xdigit:]]') THEN 'BAD_HEX'
            WHEN length(payload) < 98 OR NOT regexp_full_match(
                coalesce(brake_text, ''),
                replace('x{2}/x{8}-x{4}/x{2}/[+-]x{2}/x{2}-x{2}/x{4}', 'x', '[0-9A-Fa-f]'))
                THEN 'BAD_TEXT'
            WHEN NOT regexp_full_match(coalesce(unit_identifier, ''), '[[:xdigit:]]{8}')
                 OR NOT regexp_full_match(coalesce(session_key, ''), '[[:xdigit:]]{8}')
                THEN 'BAD_ID' END AS reason
FROM (SELECT DISTINCT * FROM brake_frames)

-- uses: taken_positions
SELECT ingest_id, payload_no::INT AS payload_no, vehicle_id, local_time,
       coalesce([{rank: d.index, state: if(d.status = 1, 'OPEN', 'CLOSED')}
                 FOR d IN w.content.dos IF d.status IS DISTINCT FROM 0], []) AS doors,
       coalesce([{rank: t.index, temperature: t.temperature}
                 FOR t IN w.content.tes IF t.temperature > -50], []) AS temperatures,
       coalesce([{rank: a.index, id: a.id, tag: a.tag}
                 FOR a IN w.content.vid IF a.status = 'active'], []) AS assets
FROM (
    SELECT *, unnest(payload_wsn) AS w, unnest(range(len(payload_wsn))) AS payload_no
    FROM taken_positions
)

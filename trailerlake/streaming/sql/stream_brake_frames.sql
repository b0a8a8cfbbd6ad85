-- uses: brake_events
SELECT * FROM brake_events

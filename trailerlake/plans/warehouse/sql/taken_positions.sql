-- uses: local_positions
SELECT *, make_timestamp(head.message_arrival_date.epoch * 1000000) AS received_time
FROM local_positions
WHERE local_day BETWEEN insert_day - 5 AND insert_day + 2

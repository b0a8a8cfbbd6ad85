-- uses: checked_frames
WITH accepted AS MATERIALIZED (SELECT * FROM checked_frames WHERE reason IS NULL)
SELECT frame_id, ('0x' || unit_identifier)::BIGINT AS unit_id,
       ('0x' || session_key)::BIGINT AS session_number,
       make_timestamp(1000000 * (
           '0x' || payload[17:18] || payload[15:16] || payload[13:14] || payload[11:12])::BIGINT)
           AS message_time,
       make_timestamp(1000000 * ('0x' || brake_text[4:11])::BIGINT) AS brake_time,
       software_version, ('0x' || payload[1:2])::INT AS payload_version,
       ('0x' || payload[3:4])::INT AS payload_type, ('0x' || payload[5:6])::INT AS payload_cause,
       ('0x' || payload[7:8])::INT AS generation_number,
       ('0x' || payload[9:10])::INT AS payload_number,
       ('0x' || brake_text[1:2])::INT / 10 AS retarder_s,
       ('0x' || brake_text[13:16])::INT / 1000 AS duration_s,
       ('0x' || brake_text[18:19])::INT AS speed_average,
       (brake_text[21] || '1')::INT * ('0x' || brake_text[22:23])::INT AS altitude_change,
       ('0x' || brake_text[25:26])::INT AS speed_begin,
       ('0x' || brake_text[28:29])::INT AS speed_end,
       ('0x' || brake_text[31:34])::INT / 100 AS pressure_bar,
       (speed_end - speed_begin) / 3.6::DOUBLE AS speed_variation
FROM accepted
QUALIFY frame_id = min(frame_id)
    OVER (PARTITION BY unit_id, session_number, message_time, brake_time)

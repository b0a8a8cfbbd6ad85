-- uses: checked_frames
SELECT frame_id, reason, length(payload)::INT AS payload_length
FROM checked_frames
WHERE reason IS NOT NULL

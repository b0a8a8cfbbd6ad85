-- uses: partner_notices
SELECT device_name, max(position_time) AS last_time FROM partner_notices GROUP BY device_name

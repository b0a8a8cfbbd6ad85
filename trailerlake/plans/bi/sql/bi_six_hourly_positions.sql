-- uses: bi_daily_positions
SELECT * FROM bi_daily_positions WHERE position_time <= TIMESTAMP '2024-03-26 05:59:59'

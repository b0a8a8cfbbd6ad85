-- uses: taken_positions
SELECT DISTINCT insert_day AS run_day, vehicle_id, position_time, received_time, latitude,
       longitude, velocidade, odometro, horimetro, ignicao, gps_valido, pos_memoria, bateriaext,
       bateriaint, blockvehicle, 0 AS satellite,
       CASE bateriaext WHEN 1 THEN diag.vehicle_voltage
                       WHEN 0 THEN diag.battery_voltage END AS supply_voltage,
       CASE WHEN diag.battery_charge_level = 0 THEN -1
            WHEN diag.battery_charge_level <= 5 THEN (diag.battery_charge_level - 1) * 25
            END AS battery_percent,
       unnest(if(len(payload_ebs) > 0, [e.content.axle_load_sum_mean FOR e IN payload_ebs], [NULL]))
           AS axle_load,
       diag.gnss_heading AS heading, diag.gnss_altitude AS altitude, head.payload_cause AS cause
FROM taken_positions

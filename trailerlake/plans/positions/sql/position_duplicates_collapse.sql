-- uses: usable_positions
SELECT vehicle_id, position_time, count(*) AS copies,
       min(data_insert)::TIMESTAMP AS first_insert, max(data_insert)::TIMESTAMP AS last_insert,
       max(latitude) AS latitude, max(longitude) AS longitude, max(velocidade) AS velocidade,
       max(odometro) AS odometro, max(horimetro) AS horimetro, max(blockvehicle) AS blockvehicle,
       max(ignicao) AS ignicao, max(gps_valido) AS gps_valido, max(pos_memoria) AS pos_memoria,
       nullif(max(ebs.axle_load_sum_mean), 0) AS load_kg
FROM usable_positions
GROUP BY vehicle_id, position_time

-- uses: _positioned
SELECT reading_id,
  coalesce(gas_oxygen - lag(gas_oxygen) OVER w, 0.0) AS d_gas_oxygen,
  coalesce(liquid_nitrogen - lag(liquid_nitrogen) OVER w, 0.0) AS d_liquid_nitrogen,
  coalesce(liquid_oxygen - lag(liquid_oxygen) OVER w, 0.0) AS d_liquid_oxygen,
  coalesce(liquid_argon - lag(liquid_argon) OVER w, 0.0) AS d_liquid_argon,
  coalesce(cooling_water - lag(cooling_water) OVER w, 0.0) AS d_cooling_water,
  coalesce(power - lag(power) OVER w, 0.0) AS d_power
FROM _positioned WINDOW w AS (PARTITION BY plant_id ORDER BY position)

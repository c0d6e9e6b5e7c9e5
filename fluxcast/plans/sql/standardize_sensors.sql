-- uses: _scaled
SELECT side, id, 'gas_oxygen' AS feature, gas_oxygen AS z FROM _scaled
UNION ALL
SELECT side, id, 'liquid_nitrogen' AS feature, liquid_nitrogen AS z FROM _scaled
UNION ALL
SELECT side, id, 'liquid_oxygen' AS feature, liquid_oxygen AS z FROM _scaled
UNION ALL
SELECT side, id, 'liquid_argon' AS feature, liquid_argon AS z FROM _scaled
UNION ALL
SELECT side, id, 'cooling_water' AS feature, cooling_water AS z FROM _scaled
UNION ALL
SELECT side, id, 'hour' AS feature, hour AS z FROM _scaled
UNION ALL
SELECT side, id, 'dow' AS feature, dow AS z FROM _scaled

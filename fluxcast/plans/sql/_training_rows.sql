-- uses: _positioned
SELECT * EXCLUDE (position) FROM _positioned
WHERE NOT ((position >= 0 AND position < 300 AND power > 11200)
        OR (position >= 300 AND position < 2000 AND power > 11000)
        OR (position >= 5000 AND position < 5179 AND power < 11000))

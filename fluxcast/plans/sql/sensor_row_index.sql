-- uses: _positioned
SELECT reading_id, plant_id, position FROM _positioned

-- uses: _encodings_all
SELECT customer_id, period, column_name, expanding AS value FROM _encodings_all

-- uses: _encodings_all
SELECT customer_id, period, column_name, CAST(prior_sum AS DOUBLE) AS prior_sum, prior_count FROM _encodings_all

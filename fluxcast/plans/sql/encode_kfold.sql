-- uses: _encodings_all
SELECT customer_id, period, column_name, fold, kfold AS value FROM _encodings_all

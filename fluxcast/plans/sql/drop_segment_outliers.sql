-- uses: _training_rows
SELECT * FROM _training_rows

-- uses: _stratified
SELECT reading_id, bin, part FROM _stratified

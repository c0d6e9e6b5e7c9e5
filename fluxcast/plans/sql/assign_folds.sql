-- uses: _folded_training
SELECT reading_id, fold FROM _folded_training

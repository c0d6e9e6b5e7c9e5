-- uses: _dense_panel
SELECT * FROM _dense_panel

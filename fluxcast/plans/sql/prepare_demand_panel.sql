-- uses: _demand_panel
SELECT * FROM _demand_panel

-- uses: _filled_panel
SELECT customer_id, period, volume_filled FROM _filled_panel

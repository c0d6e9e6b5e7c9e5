-- uses: _dense_panel
-- The densified panel with the latest observed volume at most 19 months back.
SELECT d.*,
       coalesce(d.volume, (
         SELECT arg_max(o.volume, o.period) FROM _dense_panel o
         WHERE o.customer_id = d.customer_id AND o.volume IS NOT NULL
           AND o.period < d.period AND o.period >= d.period - 19)) AS volume_filled
FROM _dense_panel d

-- uses: _demand_panel
SELECT customer_id, min(gas) AS gas, min(market_domain) AS market_domain, min(sales) AS sales,
       min(zip_code) AS zip_code, count(*) AS months, sum(volume) AS total_volume
FROM _demand_panel WHERE volume IS NOT NULL GROUP BY customer_id

-- uses: enrich_orders
SELECT *, amount::DECIMAL(24, 4) AS money FROM enrich_orders WHERE status = 'completed'

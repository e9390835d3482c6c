SELECT sales_channel, count(*) AS lines FROM fact_orders GROUP BY sales_channel

WITH buyers AS (
    SELECT wave, email, struct_pack(
        customer_id, customer_first_name := first_name, customer_last_name := last_name,
        customer_city := city, customer_state := state, member_type, member_points
    ) AS buyer
    FROM wave_customers
), listings AS (
    SELECT wave, item, struct_pack(
        product_title := title, product_category := category, product_brand := brand,
        product_msrp := msrp, product_size := size, product_color := color
    ) AS product
    FROM wave_products
    WHERE fate = 'kept'
), arrived AS MATERIALIZED (
    SELECT o.*, buyer, product, row_number() OVER () AS fact_no
    FROM wave_lines o
    LEFT JOIN buyers c ON c.email = o.email AND c.wave <= o.wave
    LEFT JOIN listings p ON p.item = o.item AND p.wave <= o.wave
), filled AS (
    SELECT f.* REPLACE (
        coalesce(f.buyer, c.buyer) AS buyer, coalesce(f.product, p.product) AS product
    )
    FROM arrived f
    LEFT JOIN buyers c ON c.email = if(f.buyer IS NULL, f.email, NULL)
    LEFT JOIN listings p ON p.item = if(f.product IS NULL, f.item, NULL)
    WHERE c.buyer IS NOT NULL OR p.product IS NOT NULL
), changes AS (
    SELECT wave::BIGINT AS commit_version, 'insert' AS change_type, * FROM arrived
    UNION ALL SELECT 4, 'delete', * FROM arrived WHERE fact_no IN (SELECT fact_no FROM filled)
    UNION ALL SELECT 4, 'insert', * FROM filled
)
SELECT
    commit_version, change_type,
    order_id, order_ts AS order_timestamp, order_status, sales_channel, market, brand_name,
    store_name, COLUMNS('^payment_'), item AS item_id, item_name, quantity, unit_price,
    order_amount, order_discount, COLUMNS('^item_(category|size|color|fit|style)$|text_issue'),
    buyer.*, product.*
FROM changes

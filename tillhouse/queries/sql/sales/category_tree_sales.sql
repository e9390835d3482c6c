WITH runs AS (
    SELECT string_split(item_category, ' > ') AS levels, unnest(range(len(levels) + 1)) AS depth, *
    FROM orders_silver
    WHERE item_category <> ''
), nodes AS (
    SELECT
        levels[:depth] AS run, count(*) AS lines, sum(quantity)::BIGINT AS units,
        sum(order_amount)::DECIMAL(24, 2) AS revenue
    FROM runs
    GROUP BY run
)
SELECT
    array_to_string(node.run, ' > ') AS path, len(node.run)::INTEGER AS depth,
    node.lines, node.units, node.revenue, node.revenue / nullif(parent.revenue, 0) AS parent_share
FROM nodes node
JOIN nodes parent ON parent.run = array_pop_back(node.run)
WHERE depth > 0

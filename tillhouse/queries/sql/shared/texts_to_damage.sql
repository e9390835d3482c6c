-- The texts that faults are put into, each with the key of its row.
SELECT item AS id, title AS text FROM raw_products

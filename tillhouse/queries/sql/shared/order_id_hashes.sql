-- Spark's signed 32-bit Murmur3 hash of each line id, in which trailing bytes are whole blocks.
WITH bytes AS (
    SELECT order_id, [
        ('0x' || hex(encode(order_id))[2 * i + 1:2 * i + 2])::HUGEINT
        FOR i IN range(strlen(order_id))
    ] AS b
    FROM (SELECT DISTINCT order_id FROM orders_silver)
), blocks AS (
    SELECT order_id, len(b) AS size,
        [
            b[i] + (b[i + 1] << 8) + (b[i + 2] << 16) + (b[i + 3] << 24)
            FOR i IN range(1, size - 2, 4)
        ] || [if(x > 127, x + 4294967040, x) FOR x IN b[size - size % 4 + 1:]] AS words
    FROM bytes
), mixed AS (
    -- Multiplying by 2^32 + 1 writes a word twice in a row, so that a shift rotates it.
    SELECT order_id, xor(size, list_reduce(
        [42::HUGEINT] || [
            ((w * 3432918353 % 4294967296 * 4294967297) >> 17) * 461845907 % 4294967296
            FOR w IN words
        ],
        lambda h, k: (((xor(h, k) * 4294967297) >> 19) * 5 + 3864292196) % 4294967296
    )) AS h0
    FROM blocks
), finished AS (
    SELECT order_id,
        xor(h0, h0 >> 16) * 2246822507 % 4294967296 AS h1,
        xor(h1, h1 >> 13) * 3266489909 % 4294967296 AS h2,
        xor(h2, h2 >> 16) AS h3
    FROM mixed
)
SELECT order_id, if(h3 < 2147483648, h3, h3 - 4294967296)::INTEGER AS id_hash FROM finished

SELECT unnest([
    'item', 'title', 'category', 'price', 'msrp', 'brand', 'size', 'color', 'fit', 'style',
    'sales_channel'
]) AS column_name

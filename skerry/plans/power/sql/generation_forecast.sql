SELECT * FROM {{typed_market_points ['A71', 'A33']}}

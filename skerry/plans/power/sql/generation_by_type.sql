SELECT * FROM {{typed_market_points ['A75', 'A16']}}

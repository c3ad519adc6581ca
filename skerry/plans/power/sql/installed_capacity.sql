SELECT * FROM {{typed_market_points ['A68', 'A33']}}

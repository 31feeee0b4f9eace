-- Rows with a rent per square foot: as a double, and in whole millionths rounded away from zero.
SELECT *,
       unit_price::DOUBLE / unit_sqft::DOUBLE AS ratio,
       sign(unit_price)::INTEGER
           * (((abs(unit_price) * 100)::HUGEINT * 2000000 + (unit_sqft * 100)::HUGEINT)
              // (unit_sqft * 200)::HUGEINT) AS millionths
FROM unit_history
WHERE neighborhood IS NOT NULL AND unit_price IS NOT NULL AND unit_sqft > 0

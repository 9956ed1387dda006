-- A day as the number yyyyMMdd.
strftime(:value, '%Y%m%d')::INT

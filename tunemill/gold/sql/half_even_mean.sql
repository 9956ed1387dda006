-- The mean of integers, rounded half-even in integer arithmetic.
sum(:value) // count(*)
    + (2 * (sum(:value) % count(*)) + sum(:value) // count(*) % 2 > count(*))::INT

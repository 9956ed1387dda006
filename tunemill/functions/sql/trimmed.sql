-- Text without outer Unicode white space.
regexp_replace(:value, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')

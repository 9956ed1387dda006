-- An instant as a UTC timestamp, whatever the session's time zone.
make_timestamp(epoch_us(:value))

-- Where the first extraction starts.
TIMESTAMPTZ '2000-01-01 00:00:00+07'

-- Whether an event time falls between the first watermark and the start of the run.
:value > {{first_watermark}} AND {{utc :value}} <= {{run_time}}

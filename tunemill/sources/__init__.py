"""Raw table readers (Parquet, landed JSON, the bronze layer, JDBC) and external sinks."""

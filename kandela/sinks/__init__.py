"""Writers: Parquet tables, the trade topic and the candle store."""

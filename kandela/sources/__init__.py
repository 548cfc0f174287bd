"""Readers: trade files, raw CSV export lines, the trade topic and the candle store."""

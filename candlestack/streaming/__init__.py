"""Structured Streaming jobs: quote ingestion with candle upkeep, and the
change feeds kept folded into the site store."""

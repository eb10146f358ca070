"""Structured Streaming versions of the pipeline: bars with a watermark,
rolling features over the bar stream, forecasts, keyed retention state and
periodic dashboard refreshes."""

"""Every job by name, for the command-line runner and the test-suite."""

from __future__ import annotations

from barforge.plans import forecasts, frames, serving, streams, ticks

JOBS = {
    "decode_envelope": ticks.decode_envelope,
    "parse_ticks": ticks.parse_ticks,
    "parse_compact_ticks": ticks.parse_compact_ticks,
    "valid_ticks": ticks.valid_ticks,
    "tick_rejects": ticks.tick_rejects,
    "select_symbols": ticks.select_symbols,
    "ohlcv_bars": ticks.ohlcv_bars,
    "ohlcv_bars_1m": ticks.ohlcv_bars_1m,
    "ohlcv_bars_1h": ticks.ohlcv_bars_1h,
    "rolling_history": ticks.rolling_history,
    "rolling_features": ticks.rolling_features,
    "rolling_features_1m": ticks.rolling_features_1m,
    "encode_messages": ticks.encode_messages,
    "ticks_roundtrip": ticks.ticks_roundtrip,
}

JOBS.update({
    "bars_roundtrip": serving.bars_roundtrip,
    "forecasts_roundtrip": serving.forecasts_roundtrip,
    "known_symbols": serving.known_symbols,
    "rejected_symbols": serving.rejected_symbols,
    "feed_status": serving.feed_status,
    "bar_view": serving.bar_view,
    "forecast_view": serving.forecast_view,
    "recent_bars": serving.recent_bars,
    "recent_forecasts": serving.recent_forecasts,
    "ordered_bars": serving.ordered_bars,
    "latest_close": serving.latest_close,
    "latest_forecast": serving.latest_forecast,
    "symbol_snapshot": serving.symbol_snapshot,
    "watchlist_rows": serving.watchlist_rows,
    "forecast_timeline": serving.forecast_timeline,
    "chart_series": serving.chart_series,
    "summary_lines": serving.summary_lines,
    "dashboard_refresh": serving.dashboard_refresh,
    "bar_table_merge": serving.bar_table_merge,
    "forecast_table_merge": serving.forecast_table_merge,
})

JOBS.update({
    "normalize_trades": frames.normalize_trades,
    "ingest_trade_frames": frames.ingest_trade_frames,
    "backfill_bars_from_frames": frames.backfill_bars_from_frames,
})

JOBS.update({
    "forecast_drift": forecasts.forecast_drift,
    "forecast_ar1": forecasts.forecast_ar1,
    "forecast_diff_order": forecasts.forecast_diff_order,
    "forecast_guards": forecasts.forecast_guards,
    "forecast_auto": forecasts.forecast_auto,
    "forecast_model_choice": forecasts.forecast_model_choice,
    "forecast_fixed_order": forecasts.forecast_fixed_order,
    "latest_window_forecast": forecasts.latest_window_forecast,
})

JOBS.update({
    "stream_ticks": streams.stream_ticks,
    "stream_bars": streams.stream_bars,
    "stream_bars_update": streams.stream_bars_update,
    "stream_late_ticks": streams.stream_late_ticks,
    "stream_features": streams.stream_features,
    "stream_restart": streams.stream_restart,
    "stream_ingest_frames": streams.stream_ingest_frames,
    "tick_hub_stream": streams.tick_hub_stream,
    "stream_recent_bars": streams.stream_recent_bars,
    "stream_recent_forecasts": streams.stream_recent_forecasts,
    "stream_watchlist": streams.stream_watchlist,
})

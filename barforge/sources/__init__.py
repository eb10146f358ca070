"""Sources and sinks: message topics (a broker or a captured replay folder),
exchange frame captures, and the watchlist."""

"""barforge: market trade data as Spark DataFrame operators.

Raw exchange frames and message-topic captures go in; validated ticks,
event-time OHLCV bars, rolling price features, per-row ARIMA forecasts and
per-symbol serving views come out.  Every operator is a DataFrame -> DataFrame
transformation built on Spark SQL, and the bar and feature operators also run
on Structured Streaming inputs.
"""

__version__ = "0.1.0"

"""barcast: forecasting from price bars as Spark jobs.

Builds bars and indicators from raw trades, profiles vendor bars, lags and
selects features, scales and splits them, trains and scores a dense
regressor across Spark partitions, and evaluates it in price units.
"""

__version__ = "0.1.0"

"""Quote-board analytics on Spark.

Turns polled JSON price feeds into a buy/sell price history, keeps that
history repaired and pruned, maintains dealer markups and a banner, and
serves the board's reads -- all as DataFrame jobs.
"""

__version__ = "0.1.0"

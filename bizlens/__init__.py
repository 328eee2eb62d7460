"""bizlens: business analytics for five operational domains, written as Spark DataFrame plans.

The package turns raw operational exports (a diner's sales, a pizza delivery service, a video
subscription service, a digital bank's ledger and a clothing retailer's till rows) into cleaned
tables and reports. Every analysis is a pure function from DataFrames to a DataFrame, built from
built-in Spark expressions so that Catalyst plans it and Tungsten runs it.

Layout:

* ``sources``   declared schemas and readers for the raw tables
* ``functions`` column expressions shared by the analyses (text cleaning, exact rounding, dates)
* ``operators`` reusable relational building blocks (ranking, shares, balances, interval expansion,
  percentiles, materialisation)
* ``plans``     the domain analyses, one module per business
* ``streaming`` incremental versions of the ledger reports on Structured Streaming
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

"""ledgerkit: composable PySpark operators for household bank and card ledgers.

The library types and deduplicates repeatedly loaded transactions, repairs their labels with
ordered rules, builds monthly reports, scores them with a quality gate and publishes them
as versioned tables. Every operator is a function from DataFrames to a DataFrame built from
built-in Spark expressions, so Catalyst plans the whole chain.
"""

__version__ = "0.1.0"

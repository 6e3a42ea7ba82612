"""halfstar: rating analytics on Spark.

Loads explicit user-movie ratings and catalog feeds, cleans and profiles them,
makes repeatable stratified and time-based holdouts, fits regularized movie and
user bias models with an optional interaction term and clamping, tunes them over
whole parameter grids, and reports rankings, diagnostics and RMSE comparisons.
Every operator takes and returns DataFrames; only scalars and grid-sized results
reach the Spark driver.
"""

__version__ = "0.1.0"

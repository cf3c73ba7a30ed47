"""cinetrail: rating-history analytics on Spark.

Loads and audits movie-rating tables, recommends each user's next movies from
first-order transition probabilities and from shared content tags, estimates
genre preferences, and turns the results into report tables. Every operator is
a function from DataFrames to a DataFrame, so Catalyst plans each job whole.
"""

__version__ = "0.1.0"

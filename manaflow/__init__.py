"""manaflow: card catalog, price and combo analytics on Spark.

Raw feeds are landed as dated snapshot tables, cleaned into one current
record per key (staging), merged across sources (intermediate) and published
as analytics tables (marts). Transforms are ``DataFrame -> DataFrame``
functions built from Spark's built-in operators.
"""

__version__ = "0.1.0"

"""Order analytics on Spark: loading, cleaning and summarising a shop's daily order feed."""

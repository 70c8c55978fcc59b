"""pyspark.ml models over viewing behaviour: return and engagement prediction,
viewer segments and recommendations."""

"""Model fits on pyspark.ml: regression, logistic, trees, boosting, approximate kernel classifier."""

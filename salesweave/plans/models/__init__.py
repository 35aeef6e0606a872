"""Statistical sales models, each fitted on aggregates computed in Spark."""

"""Models trained on the ride data lake. Training runs on Spark, and scoring uses only column expressions and joins."""

"""revlens: review-sentiment analytics on Spark.

Validation, profiling, feature building, TF-IDF training, scoring, prediction
logging and drift monitoring for labelled product reviews, written as
DataFrame-to-DataFrame operators over Spark SQL, MLlib and Structured Streaming.
"""

__version__ = "0.1.0"

"""lifeboat: passenger-survival analytics on Spark.

Takes a passenger manifest from first look to an evaluated classifier:
profiling, survival rates by segment and histogram bucket, median and mode
imputation, feature extraction and binning, reproducible splits, and training
and comparison of four MLlib classifiers. Every step is a DataFrame or MLlib
operation, so it runs wherever Spark runs.

Layout:
    functions  column expressions (rates, titles, codes, bins)
    operators  generic DataFrame operators (profile, quantiles, rates,
               features, models, change feeds, validation)
    sources    raw CSV-line parsing and positional imports
    plans      the passenger jobs that wire operators together
    streaming  Structured Streaming versions of the incremental jobs
"""

__version__ = "0.1.0"

"""Column expressions: built from ``pyspark.sql.functions`` only, so they stay in codegen."""

from lifeboat.functions.bins import bin_edges, bucket_upper_edge, in_buckets, zero_sum_flag
from lifeboat.functions.codes import encode, extract_token
from lifeboat.functions.rates import half_up_mean, half_up_ratio

__all__ = [
    "bin_edges",
    "bucket_upper_edge",
    "encode",
    "extract_token",
    "half_up_mean",
    "half_up_ratio",
    "in_buckets",
    "zero_sum_flag",
]

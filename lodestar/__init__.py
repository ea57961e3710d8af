"""lodestar: retrieval and analytics over business listings and customer reviews on Spark.

The library turns raw listing and review tables into gold text documents, chunks and
embeds them, answers whole tables of search requests with filtered exact (or approximate)
vector search, assembles evidence into prompts for batch answer generation, and computes
ratings, sentiment shares and review feeds for every business in one plan.

Every public operator takes and returns DataFrames. Models (text encoders, answer
generators) are supplied by the caller; model-free defaults are included.
"""

__version__ = "0.1.0"

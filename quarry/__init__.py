"""quarry: batch, streaming and corpus-preparation jobs expressed as Spark DataFrame plans.

Subpackages:
  sources    table readers with declared schemas, file-format round trips
  functions  Column-expression helpers (URLs, text, vectors, hashing)
  operators  reusable DataFrame operators Spark lacks (skew-safe as-of and
             neighbour lookups, interval counts, clustering rounds)
  plans      the jobs themselves, one function per job taking DataFrames
  streaming  Structured Streaming versions of the event jobs
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming"]

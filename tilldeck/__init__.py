"""tilldeck: point-of-sale CSV loading and sales dashboards on Spark.

Packages:
    sources    landing-folder CSV reading, the warehouse tables, JDBC
    functions  column expressions: cell parsing, keys, display text
    operators  validation, deduplication, report aggregates
    plans      end-to-end loads and query entry points over folders
    streaming  continuous loading and streamed dashboard figures
"""

"""petstar: a PySpark batch and streaming engine for a pet-shop retail star schema.

Raw sale rows exported as CSV are cleaned, typed and keyed into six dimensions and
a sales fact; report marts, analyses, data checks and exports are built from the
star. Every step is a ``DataFrame -> DataFrame`` function on Spark's built-in
expressions, so Catalyst can prune, push down and plan the work.
"""

__all__ = ["functions", "sources", "sinks", "operators", "plans", "streaming"]

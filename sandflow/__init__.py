"""sandflow: Spark jobs that turn sandbox packet captures of malware samples into a
labelled flow dataset, remove background traffic from it, and describe it.

The library is a set of DataFrame -> DataFrame operators (``sandflow.operators``),
readers and writers (``sandflow.sources``), column expressions (``sandflow.functions``),
end-to-end jobs over a folder of tables (``sandflow.plans``) and Structured
Streaming jobs (``sandflow.streaming``).
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]

"""quarry: batch and streaming analytics jobs written on the Spark DataFrame API.

Four workloads are built from small, composable DataFrame operators:

* text statistics over a corpus of lines (``quarry.plans.text``),
* web-server access-log analytics (``quarry.plans.weblog``, ``quarry.streaming.weblog``),
* emergency-service call reporting (``quarry.plans.calls``),
* regression models of power-plant output (``quarry.plans.plant``),

plus checksum manifests for replicated datasets (``quarry.plans.replicas``).
Every job reads tables with ``spark.read`` and leaves planning to Catalyst; Python runs
inside tasks only where a built-in expression cannot state the semantics.
"""

__all__ = ["sources", "functions", "operators", "plans", "streaming"]

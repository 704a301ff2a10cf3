"""Graph algorithms over a DataFrame of distinct edges from ``src`` to ``dst``.

Each algorithm repeats joins and aggregations until convergence, with no iteration limit. Each pass is
checkpointed to shared storage, and only convergence metrics are collected to the driver. When ``group_cols`` is
given, each combination of values in those columns defines a separate graph, and all graphs are processed together.
"""

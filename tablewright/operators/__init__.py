"""The building blocks the jobs are made of.

``profile`` (value table and per-column statistics), ``screen`` (sketch-first
profiling), ``roles`` (role rules), ``reduce`` and ``reduce_csv`` (plans and
their application), ``checks`` (data-quality checks and alerts), ``features``
(scaling, encoding, logistic regression) and ``approx`` (bounded-memory sketches).
"""

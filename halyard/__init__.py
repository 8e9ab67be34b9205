"""halyard: applied data-science jobs on Spark DataFrames, SQL, MLlib and
Structured Streaming.

Each job in :mod:`halyard.plans` reads the raw domain tables from a folder
and returns a DataFrame; the building blocks live in :mod:`halyard.operators`,
:mod:`halyard.functions`, :mod:`halyard.sources` and :mod:`halyard.streaming`.
"""

__version__ = "0.1.0"

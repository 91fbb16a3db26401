"""Predefined queries and jobs over a snapshot, each with the signature (spark, data_dir).

Queries that write data use a new lake in the cluster's scratch space and never modify the
snapshot. Where a query can be expressed in SQL, the corresponding `_sql` module provides a DuckDB
reference implementation, and the tests compare the results.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from countscape.queries import cohort, files, genes, layers, models, neighbors, samples

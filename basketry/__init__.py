"""Order and shopping-basket analytics on Apache Spark.

Orders arrive as nested, loosely typed JSON. The library cleans them, stores them as an order table and a
line table, updates both with batch or streaming jobs, and reports on them.
"""

__version__ = "0.1.0"

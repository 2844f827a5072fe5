"""Millwright: industrial maintenance analytics on Spark.

JSON batches of work orders, equipment and technicians are ingested into audited staging tables,
validated, and published as data marts for downtime, cost and technician performance.
"""

__version__ = "0.1.0"

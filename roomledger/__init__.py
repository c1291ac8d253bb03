"""roomledger: constraint-checked loading and reporting of rooms and their residents on Spark.

The package turns submitted JSON records of rooms and students into typed, integrity-checked
tables, keeps a run-by-run store of them, and computes the room reports (head counts, youngest
rooms, widest age spread, mixed occupancy) as Spark DataFrame jobs, with JSON and XML export.
"""

__all__ = ["schema", "session"]

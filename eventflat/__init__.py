"""Turn queued e-commerce analytics events into clean Spark tables.

Deliveries are decoded on the executors, absorbed into a raw table by a latest-wins
upsert, flattened to one wide row per item with a stable id, and reported on.
"""

__version__ = "0.1.0"

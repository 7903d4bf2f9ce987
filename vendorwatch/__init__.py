"""vendorwatch: supplier inspection analytics on Spark.

Cleans and merges inspection exports, defect reports and offline records
into canonical inspections, loads only what is new, and turns the stored
inspection history into the lists that set inspection priority.
"""

__version__ = "0.1.0"

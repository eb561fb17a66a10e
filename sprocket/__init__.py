"""sprocket: a Spark-native sales warehouse.

Raw CRM and ERP extracts of a bicycle retailer land in a bronze layer, are
cleansed into silver (deduplication, code and key standardisation, date
validation, product validity ranges, sales and price repair) and are published
as a gold star schema: customer and product dimensions around a sales fact.
Quality checks return the offending rows; reports, incremental loads and
streaming jobs build on the same DataFrame operators.
"""

from sprocket.settings import DEFAULT_AS_OF, TEXT_LIMIT

__all__ = ["DEFAULT_AS_OF", "TEXT_LIMIT"]

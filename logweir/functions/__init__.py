"""Column expressions for access log fields. All use built-in Spark functions, never UDFs."""

from pyspark.sql import Column

ColumnOrName = Column | str

"""Column expressions shared by the operators. Like Spark's built-ins, they accept columns or column names."""

from pyspark.sql import Column

ColumnOrName = Column | str

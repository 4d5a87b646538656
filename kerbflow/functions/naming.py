"""Column aliasing through keyword arguments, which puts the name first for readability."""

from pyspark.sql import Column


def alias_columns(**columns: Column) -> list[Column]:
    """Alias each column with its keyword name.

    ``df.agg(*alias_columns(total=F.sum("x")))`` is equivalent to
    ``df.agg(F.sum("x").alias("total"))``.
    """
    return [column.alias(name) for name, column in columns.items()]

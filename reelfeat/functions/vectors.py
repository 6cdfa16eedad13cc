"""Vector and array expressions built from Spark built-ins (no Python UDFs)."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_doubles(arr: str | Column) -> Column:
    return _col(arr).cast("array<double>")


def array_to_text(arr: str | Column, sep: str = ",") -> Column:
    """Components as text joined by ``sep``, without brackets or spaces.

    Each component is widened to double and printed in Java's shortest
    round-trip form, so parsing a component gives back the same double; NaN and
    infinities print as NaN, Infinity and -Infinity.
    """
    return F.array_join(F.transform(as_doubles(arr), lambda x: x.cast("string")), sep, "null")


def vector_to_text(vec: str | Column, sep: str = ",") -> Column:
    """An MLlib vector as comma-separated components without brackets."""
    return array_to_text(vector_to_array(_col(vec)), sep)


def scalar_to_vector(x: str | Column) -> Column:
    """Wrap a double as a dense vector of width 1 (the form MLlib scalers take)."""
    return array_to_vector(F.array(_col(x).cast("double")))


def dot(a: str | Column, b: str | Column) -> Column:
    products = F.zip_with(as_doubles(a), as_doubles(b), lambda x, y: x * y)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def norm(a: str | Column) -> Column:
    return F.sqrt(F.aggregate(as_doubles(a), F.lit(0.0), lambda acc, x: acc + x * x))


def is_usable_vector(a: str | Column) -> Column:
    """Non-null, non-empty, finite, no NaN, non-zero norm: a vector cosine can use."""
    arr = as_doubles(a)
    n = norm(arr)
    return (arr.isNotNull() & (F.size(arr) > 0)
            & F.forall(arr, lambda x: x.isNotNull() & ~F.isnan(x)
                       & (F.abs(x) != float("inf")))
            & (n > 0) & ~F.isnan(n) & (n != float("inf")))


def indexes_to_sparse(indexes: str | Column, size: str | Column) -> Column:
    """Sorted distinct indexes and a width as an MLlib sparse 0/1 vector.

    Built from the vector type's own layout (type 0 = sparse), so the
    conversion stays a JVM expression, and MLlib stages take the column.
    """
    idx = F.array_sort(F.array_distinct(_col(indexes)))
    size_col = _col(size) if not isinstance(size, int) else F.lit(size)
    struct = F.struct(
        F.lit(0).cast("byte").alias("type"),
        size_col.cast("int").alias("size"),
        idx.cast("array<int>").alias("indices"),
        F.transform(idx, lambda _: F.lit(1.0)).alias("values"))
    typed = StructType([StructField("vector", VectorUDT())])
    return F.from_json(F.to_json(F.struct(struct.alias("vector"))), typed)["vector"]

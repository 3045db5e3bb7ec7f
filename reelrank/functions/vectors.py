"""Arithmetic on vectors stored as array columns. Arguments are SQL expressions."""

from pyspark.sql import Column
from pyspark.sql.functions import array_repeat, expr, size, zip_with

# Longer sums nest too deeply for the analyzer.
_MAX_UNROLLED_LENGTH = 128


def dot(left: str, right: str, length: int = 0) -> Column:
    """Compute the dot product, summing components in index order.

    Vectors of the expected `length` use an unrolled sum, which supports Spark code generation. The fallback is
    interpreted and several times slower.
    """
    fallback_expr = f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0D, (total, term) -> total + term)"
    if not 0 < length <= _MAX_UNROLLED_LENGTH:
        return expr(fallback_expr)
    terms = " + ".join(
        f"get({left}, {index}) * get({right}, {index})" for index in range(length)
    )
    return expr(f"if(size({left}) = {length}, 0D + {terms}, {fallback_expr})")


def scale_vector(vector: str, factor: Column) -> Column:
    """Multiply a vector by a scalar. `factor` stays outside the lambda to avoid re-evaluating it per element."""
    return zip_with(
        vector, array_repeat(factor, size(vector)), lambda x, scalar: x * scalar
    )


def norm(vector: str) -> Column:
    """Compute the Euclidean (L2) norm."""
    return expr(f"sqrt(aggregate({vector}, 0D, (total, x) -> total + x * x))")


def distance(left: str, right: str) -> Column:
    """Compute the Euclidean distance."""
    return norm(f"zip_with({left}, {right}, (a, b) -> a - b)")


def is_nonzero(vector: str) -> Column:
    """Return whether a vector has at least one nonzero component."""
    return expr(f"exists({vector}, x -> x != 0)")

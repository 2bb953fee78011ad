"""Expressions over ``array<double>`` columns, written to stay inside generated code."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Unrolling longer sums would make the generated method too large for the JIT compiler.
_MAX_UNROLLED_RANK = 32


def is_finite(number: Column | str) -> Column:
    """Return false for NaN and infinities, and null for null. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def is_valid_vector(vector: str, rank: int) -> Column:
    """Check that a vector has exactly ``rank`` components, all finite. Never returns null."""
    # array_contains returns null, not false, if there is no match and the array contains a null.
    return F.expr(
        f"coalesce(size(`{vector}`) = {rank}"
        f" AND NOT array_contains(`{vector}`, double('-inf'))"
        f" AND array_max(`{vector}`) < double('inf'), false)"
    )


def is_zero(vector: str) -> Column:
    return (F.array_min(vector) == 0) & (F.array_max(vector) == 0)


def dot(left: str, right: str, rank: int) -> Column:
    """Compute the dot product, summing in component order; null if either vector is null."""
    return _sum_over_components("{0} * {1}", left, right, rank)


def squared_distance(left: str, right: str, rank: int) -> Column:
    return _sum_over_components("pow({0} - {1}, 2)", left, right, rank)


def _sum_over_components(template: str, left: str, right: str, rank: int) -> Column:
    if rank > _MAX_UNROLLED_RANK:
        terms = f"zip_with(`{left}`, `{right}`, (a, b) -> {template.format('a', 'b')})"
        return F.expr(f"aggregate({terms}, 0D, (total, term) -> total + term)")
    pairs = ((f"get(`{left}`, {k})", f"get(`{right}`, {k})") for k in range(rank))
    return F.expr(" + ".join(["0D", *(template.format(*pair) for pair in pairs)]))


def aggregate_componentwise(aggregate: str, vector: str, rank: int) -> Column:
    """Apply a SQL aggregate such as ``sum`` or ``avg`` to each component, combining map-side."""
    components = ", ".join(f"{aggregate}(get(`{vector}`, {k}))" for k in range(rank))
    return F.expr(f"array({components})")


def normalize_vectors(df: DataFrame, rank: int) -> DataFrame:
    """L2-normalize ``factors`` so that dot products are cosine similarities. Drop zero vectors.

    Dividing by the largest absolute component first avoids overflow and underflow when squaring.
    """
    if rank > _MAX_UNROLLED_RANK:
        scaled = (
            f"zip_with(factors, array_repeat(_scale, {rank}), (x, scale) -> x / scale)"
        )
    else:
        scaled = "array({})".format(
            ", ".join(f"get(factors, {k}) / _scale" for k in range(rank))
        )
    return (
        df.filter(~is_zero("factors"))
        .withColumn(
            "_scale", F.greatest(F.array_max("factors"), -F.array_min("factors"))
        )
        .withColumn("factors", F.expr(scaled))
        .withColumn("_scale", F.sqrt(dot("factors", "factors", rank)))
        .withColumn("factors", F.expr(scaled))
        .drop("_scale")
    )


def explode_factors(df: DataFrame) -> DataFrame:
    """Explode ``factors`` into ``k`` and ``factor`` columns, preserving column order."""
    # With plain posexplode, Spark infers and pushes down a filter that recomputes every vector.
    components = F.posexplode_outer("factors").alias("k", "factor")
    return df.select(
        *(components if name == "factors" else name for name in df.columns)
    )

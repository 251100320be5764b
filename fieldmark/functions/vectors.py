"""Arithmetic on array columns: model outputs, weights and feature vectors."""

import json
import math
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_insert,
    array_max,
    array_min,
    array_position,
    array_repeat,
    array_size,
    coalesce,
    exp,
    from_json,
    get,
    lit,
    log,
    size,
    transform,
    try_divide,
    when,
    zip_with,
)

from fieldmark.functions import ColumnOrName, as_column


def _bind(value: Column, body: Callable[[Column], Column]) -> Column:
    # An expression inside a lambda is re-evaluated per element; binding it to a lambda variable evaluates it once.
    return transform(array(value), body)[0]


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _shifted_exponentials(logits: Column) -> Column:
    return _bind(
        array_max(logits).cast("double"),
        lambda shift: transform(logits, lambda x: exp(x - shift)),
    )


def _pair_exponentials(logits: Column) -> list[Column]:
    # Higher-order functions are interpreted, so unroll the same arithmetic for the common binary case to use codegen.
    shift = array_max(logits).cast("double")
    return [exp(get(logits, index) - shift) for index in (0, 1)]


def all_finite(values: ColumnOrName) -> Column:
    """Return whether the array is non-empty and contains no null, NaN or infinite values."""
    # NaN sorts above infinity, and array_contains returns null if there is no match and the array contains a null.
    finite = (array_max(values) < math.inf) & ~array_contains(
        values, lit(-math.inf).cast("float")
    )
    return coalesce(finite, lit(False))


def argmax(values: ColumnOrName) -> Column:
    """Return the zero-based index of the first occurrence of the maximum."""
    return (array_position(values, array_max(values)) - 1).cast("int")


def argmin(values: ColumnOrName) -> Column:
    """Return the zero-based index of the first occurrence of the minimum."""
    return (array_position(values, array_min(values)) - 1).cast("int")


def softmax(logits: ColumnOrName) -> Column:
    """Convert logits to probabilities with a numerically stable, double-precision softmax."""
    logits = as_column(logits)
    exp0, exp1 = _pair_exponentials(logits)
    binary_probs = array(exp0 / (exp0 + exp1), exp1 / (exp0 + exp1))
    multiclass_probs = _bind(
        _shifted_exponentials(logits),
        lambda exps: _bind(
            _array_sum(exps), lambda sum_exp: transform(exps, lambda x: x / sum_exp)
        ),
    )
    return when(array_size(logits) == 2, binary_probs).otherwise(multiclass_probs)


def cross_entropy(logits: ColumnOrName, true_index: ColumnOrName) -> Column:
    """Return the negative log-probability of the true class, which stays finite even if the probability underflows."""
    logits = as_column(logits)
    logit_gap = array_max(logits).cast("double") - get(logits, true_index)
    exp0, exp1 = _pair_exponentials(logits)
    sum_exp = when(array_size(logits) == 2, exp0 + exp1).otherwise(
        _array_sum(_shifted_exponentials(logits))
    )
    return logit_gap + log(sum_exp)


def label_at(class_names: ColumnOrName, index: ColumnOrName) -> Column:
    """Look up a class name, falling back to the index as a string."""
    return coalesce(get(class_names, index), as_column(index).cast("string"))


def mean_absolute_difference(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the mean element-wise absolute difference of two equal-length arrays, in double precision."""
    abs_diffs = zip_with(left, right, lambda a, b: F.abs(a.cast("double") - b))
    return try_divide(_array_sum(abs_diffs), size(left))


def one_hot(index: ColumnOrName, length: int) -> Column:
    """One-hot encode ``index`` as an array of size ``length``. A null index yields all zeros."""
    index = as_column(index).cast("int")
    zero = lit(0.0)
    encoded = array_insert(array_repeat(zero, length - 1), index + 1, lit(1.0))
    return coalesce(encoded, array_repeat(zero, length))


def matrix_vector_product(matrix: ColumnOrName, values: ColumnOrName) -> Column:
    """Multiply a matrix, stored as an array of rows, by a vector."""
    return transform(
        matrix,
        lambda row: _array_sum(
            zip_with(row, values, lambda weight, value: weight * value)
        ),
    )


def affine_transform(
    values: ColumnOrName, weights: list[list[float]], biases: list[float]
) -> Column:
    """Compute ``weights @ values + biases`` for an array column, with constant weights and biases."""
    product = matrix_vector_product(
        from_json(lit(json.dumps(weights)), "array<array<double>>"), values
    )
    return zip_with(product, lit(biases), lambda x, bias: x + bias)

"""Validation rules for raw detection rows."""

from functools import reduce
from operator import add, or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, length, when

from camtally.model import CAMERA, DETECTION, ITEM, LOCATION, MAX_ITEM_LENGTH, TIME


def _validation_error_conditions() -> dict[str, Column]:
    """Return the error conditions by name, most severe first. No condition evaluates to null."""
    return {
        "missing_id": col(DETECTION).isNull(),
        "missing_location": col(LOCATION).isNull(),
        "missing_camera": col(CAMERA).isNull(),
        "missing_time": col(TIME).isNull(),
        "item_too_long": col(ITEM).isNotNull() & (length(ITEM) > MAX_ITEM_LENGTH),
    }


def is_valid() -> Column:
    """Return a boolean column that is true for rows with no validation errors."""
    return ~reduce(or_, _validation_error_conditions().values())


def first_validation_error() -> Column:
    """Return the name of the row's most severe validation error, or null if it is valid."""
    return coalesce(
        *(
            when(condition, name)
            for name, condition in _validation_error_conditions().items()
        )
    )


def fault_count() -> Column:
    """Return the number of validation errors in the row."""
    return reduce(
        add,
        (
            condition.cast("int")
            for condition in _validation_error_conditions().values()
        ),
    )

"""Decorators that clean up a query's scratch tables when it finishes."""

from collections.abc import Callable
from functools import partial, wraps

from pyspark.sql import DataFrame, SparkSession

from tillroll.sources.folders import materialize_with_cleanup, scratch_scope

Query = Callable[..., DataFrame]


def leaves_no_scratch(query: Query) -> Query:
    """Delete the query's scratch tables when it finishes.

    Use for queries whose result reads only the output they have written.
    """

    @wraps(query)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        with scratch_scope(spark):
            return query(spark, *args, **kwargs)

    return wrapper


def keeps_only_its_result(query: Query) -> Query:
    """Materialize the query's result, then delete its intermediate scratch tables.

    Use for queries whose scratch tables are much larger than their result.
    """

    @wraps(query)
    def wrapper(spark: SparkSession, *args, **kwargs) -> DataFrame:
        return materialize_with_cleanup(spark, partial(query, spark, *args, **kwargs))

    return wrapper

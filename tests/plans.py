"""Looking at physical plans."""

import contextlib
import re
from collections.abc import Callable, Iterator

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame


def physical_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().simpleString()


def assert_scalable_plan(rows: DataFrame) -> None:
    """No product of tables, no Python per row, and no window over a whole table."""
    plan = physical_plan(rows)
    assert not re.search(r"CartesianProduct|NestedLoopJoin|BatchEvalPython", plan), plan
    window_in_one_task = r"Window \[.*\n(?:.*(?:Sort|QueryStage).*\n)*.*SinglePartition"
    assert not re.search(window_in_one_task, plan), plan


@contextlib.contextmanager
def stored_plans_must_scale() -> Iterator[None]:
    """Apply :func:`assert_scales` to all that is checkpointed or written within the block.

    Storing cuts the lineage, so the plan of a result shows nothing of what went before.
    """

    def checked(store: Callable) -> Callable:
        def check_and_store(source, *arguments, **options):
            assert_scalable_plan(
                source if isinstance(source, DataFrame) else source._df
            )
            return store(source, *arguments, **options)

        return check_and_store

    methods = {
        DataFrame: ["checkpoint"],
        DataFrameWriter: ["parquet", "json", "saveAsTable"],
    }
    with pytest.MonkeyPatch.context() as patch:
        for owner, names in methods.items():
            for name in names:
                patch.setattr(owner, name, checked(getattr(owner, name)))
        yield

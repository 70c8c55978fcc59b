"""Intermediate tables in the shared folder."""

import os

import pytest

from watchlens.session import settled, shared_dir, store


def tables(spark) -> set[str]:
    folder = f"{shared_dir(spark)}/watchlens"
    return set(os.listdir(folder.removeprefix("file:"))) if os.path.isdir(folder.removeprefix("file:")) else set()


@settled
def doubled(df):
    return store(df.selectExpr("2 * id AS id"), "step")


@settled
def fourfold(df):
    return doubled(doubled(df))


def test_only_the_result_stays(spark):
    given = store(spark.range(5), "given")
    before = tables(spark)
    result = fourfold(given)
    left = tables(spark) - before
    assert len(left) == 1 and left.pop().startswith("fourfold-")
    assert before <= tables(spark)
    assert sorted(r["id"] for r in result.collect()) == [0, 4, 8, 12, 16]


def test_a_failed_function_leaves_no_tables(spark):
    @settled
    def broken(df):
        store(df, "step")
        raise ValueError("no result")

    before = tables(spark)
    with pytest.raises(ValueError, match="no result"):
        broken(spark.range(5))
    assert tables(spark) == before

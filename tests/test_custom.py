import pandas as pd
import pytest

from conftest import assert_same_rows, data_dir
from tidemark.operators import windows as W
from tidemark.plans import paths


def _windows(spark):
    df = paths.readings(spark, data_dir("sf0.001")).select("sensor_id", "event_ms", "reading", "arrival_ms", "seq")
    return W.sliding_window(df)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", [(paths.window_fold, paths.WINDOW_FOLD_SQL),
                                       (paths.window_apply, paths.WINDOW_APPLY_SQL)], ids=["fold", "apply"])
def test_sliding_windows_match_sql(spark, query, sql, sf):
    assert_same_rows(query(spark, data_dir(sf)), sql, data_dir(sf))

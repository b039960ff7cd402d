import pytest

from conftest import assert_same_rows, data_dir
from tidemark.plans import paths

CASES = [
    (paths.tumbling_windows, paths.TUMBLING_WINDOWS_SQL),
    (paths.sliding_windows, paths.SLIDING_WINDOWS_SQL),
    (paths.tumbling_group_max, paths.TUMBLING_GROUP_MAX_SQL),
    (paths.sliding_sensor_avg, paths.SLIDING_SENSOR_AVG_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, query, sql, sf):
    d = data_dir(sf)
    assert_same_rows(query(spark, d), sql, d)

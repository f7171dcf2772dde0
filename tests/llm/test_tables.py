from collections import Counter

import pytest

from cliptrail.llm.tables import join_sparse, save
from tests.llm.corpus import make_df

ROWS = [(key, f"row {key}") for key in [*range(200), 4, 5, None]]
NOTES = [(key, -key) for key in range(0, 300, 2)]


@pytest.fixture(scope="module")
def sides(spark):
    left_df = save(make_df(spark, "key long, text string", ROWS))
    return left_df, make_df(spark, "key long, note long", NOTES)


@pytest.mark.parametrize(("words", "scans"), [(1, 1), (4, 2)])
def test_join_sparse_skips_saturated_bitmap_without_changing_results(
    sides, words, scans
):
    notes_by_key = dict(NOTES)
    expected = {
        "left": [(*row, notes_by_key.get(row[0])) for row in ROWS],
        "inner": [
            (*row, notes_by_key[row[0]]) for row in ROWS if row[0] in notes_by_key
        ],
        "semi": [row for row in ROWS if row[0] in notes_by_key],
        "anti": [row for row in ROWS if row[0] not in notes_by_key],
    }
    joins = {how: join_sparse(*sides, ["key"], how, words) for how in expected}
    plan = joins["anti"]._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan") == scans
    for how, rows in expected.items():
        assert Counter(map(tuple, joins[how].collect())) == Counter(rows)

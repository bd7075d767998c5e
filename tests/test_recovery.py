"""Jobs that store or iterate give the same rows when Spark has to compute lost shuffle output again."""

import pytest

from insightmill.queries.control import detect_changed_insights
from insightmill.queries.dependencies import dependency_groups
from insightmill.queries.exports import load_keyed_tables
from insightmill.queries.tables import refresh_keyed_insight
from tests.outages import losing_shuffle_output
from tests.support import assert_rows


@pytest.mark.parametrize(
    "job",
    [
        detect_changed_insights,
        refresh_keyed_insight,
        load_keyed_tables,
        dependency_groups,
    ],
)
def test_lost_shuffle_output_changes_no_row(spark, data_root, job):
    folder = str(data_root / "sf0.001")
    undisturbed = job(spark, folder).collect()
    with losing_shuffle_output(spark):
        assert_rows(job(spark, folder), undisturbed)

from collections import Counter

from strata.columns import LOADED_AT
from strata.jobs.streams.jobs import stream_drop_redeliveries
from tests import model
from tests.compare import read_input_rows


def test_deduplicates_changes_and_keeps_a_source_load_time(spark, data_dir):
    result = stream_drop_redeliveries(spark, data_dir)
    rows_by_change = model.group_rows(
        read_input_rows(data_dir, "raw_subscription"), result.columns[:-1]
    )
    deduplicated_rows = result.collect()
    assert Counter(row[:-1] for row in deduplicated_rows) == Counter(
        rows_by_change.keys()
    )
    assert all(
        row[-1] in {source_row[LOADED_AT] for source_row in rows_by_change[row[:-1]]}
        for row in deduplicated_rows
    )

"""Incremental loads: batches in any order, applied twice, with a restart, give the whole table."""

import datetime as dt
import uuid

from tests.compare import rows_of, spark_frame
from usagelens.operators.events import normalize_events
from usagelens.operators.users import user_metrics
from usagelens.session import shared_dir
from usagelens.sources import read_telemetry
from usagelens.streaming import incremental as INC

CUTS = [dt.datetime(2025, 10, 1), dt.datetime(2025, 11, 1), dt.datetime(2025, 12, 1)]


def test_any_order_reruns_and_restart(spark, data_root):
    raw = read_telemetry(spark, f"{data_root}/odd")
    state = f"{shared_dir(spark)}/test-incremental-{uuid.uuid4().hex}"
    ids = [b for b, _, _ in INC.batch_bounds(CUTS)]
    # A first run applies two late batches, then "stops".
    INC.load_batches(spark, raw, CUTS, state, only=[ids[3], ids[1]], with_users=True)
    # A rerun of an applied batch changes nothing; the restart applies the rest.
    INC.load_batches(spark, raw, CUTS, state, only=[ids[1]], rerun=True, with_users=True)
    applied = INC.load_batches(spark, raw, CUTS, state, with_users=True)
    assert applied == [ids[0], ids[2]]
    got = spark_frame(INC.events_table(spark, state))
    want = spark_frame(normalize_events(raw))
    assert rows_of(got, want.columns) == rows_of(want, want.columns)
    got_u = spark_frame(INC.users_table(spark, state))
    want_u = spark_frame(user_metrics(normalize_events(raw)))
    assert rows_of(got_u, want_u.columns) == rows_of(want_u, want_u.columns)


def test_stops_inside_a_batch(spark, data_root):
    """A stop after the events were appended, or after the state was written but before
    the commit, loses and duplicates nothing once the job is restarted."""
    raw = read_telemetry(spark, f"{data_root}/odd")
    state = f"{shared_dir(spark)}/test-incremental-{uuid.uuid4().hex}"
    bounds = INC.batch_bounds(CUTS)
    first, lo, hi = bounds[0]
    INC.merge_batch(spark, INC.select_batch(raw, lo, hi), state, f"{first}-1")
    INC.load_batches(spark, raw, CUTS, state, only=[first], with_users=True)
    second, lo, hi = bounds[1]
    fresh, redo = INC.merge_batch(spark, INC.select_batch(raw, lo, hi), state, f"{second}-2")
    INC.update_users(spark, state, fresh, redo, 2)
    INC.load_batches(spark, raw, CUTS, state, with_users=True)
    got_u = spark_frame(INC.users_table(spark, state))
    want_u = spark_frame(user_metrics(normalize_events(raw)))
    assert rows_of(got_u, want_u.columns) == rows_of(want_u, want_u.columns)

import os
import shutil
import tempfile

import pyarrow.parquet as pq
from ledgerline.streaming import pageviews as P
from tests.helpers import assert_same, duck


def _split_copy(src_file, n_parts, folder):
    """Copy a table as several files, in id order, to feed a stream in parts."""
    t = pq.read_table(src_file)
    t = t.sort_by(t.column_names[0])
    step = (t.num_rows + n_parts - 1) // n_parts
    for i in range(n_parts):
        pq.write_table(t.slice(i * step, step), os.path.join(folder, f"part-{i:03d}.parquet"))


def test_sessions_match_sql(spark, sf001):
    assert_same(P.pageview_stream_sessions_job(spark, sf001), duck(P.PAGEVIEW_STREAM_SESSIONS_SQL, sf001))


def test_sessions_restart_without_double_count(spark, sf0001):
    src = tempfile.mkdtemp(prefix="pv-src-")
    state = tempfile.mkdtemp(prefix="pv-state-")
    _split_copy(os.path.join(sf0001, "web_pageviews.parquet"), 4, src)
    # first run sees two files, the restart sees the rest plus a replay of everything
    keep = sorted(os.listdir(src))
    hold = tempfile.mkdtemp(prefix="pv-hold-")
    for f in keep[2:]:
        shutil.move(os.path.join(src, f), os.path.join(hold, f))
    P.run_sessionizer(spark, src, state, max_files_per_trigger=1)
    for f in keep[2:]:
        shutil.move(os.path.join(hold, f), os.path.join(src, f))
    P.run_sessionizer(spark, src, state, max_files_per_trigger=1)
    P.run_sessionizer(spark, src, state)
    assert_same(P.current_sessions(spark, state), duck(P.PAGEVIEW_STREAM_SESSIONS_SQL, sf0001))

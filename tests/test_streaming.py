"""Tests that streaming output is independent of arrival order, batch boundaries and restarts."""

from __future__ import annotations

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from depotlens.sources.stored import get_output_table
from depotlens.streaming import edges, reports, results_sql, reviews
from depotlens.streaming.runner import Pace
from tests.compare import assert_matches_sql
from tests.feeds import make_edge_case_tables, make_rows, to_arrow
from tests.plain import to_multiset

STREAMS = {
    reports.stream_embed_reports: ["shipment_reports"],
    reports.stream_daily_report_affinity: ["shipment_reports"],
    reviews.stream_standing_questions: ["supplier_reviews"],
    reviews.stream_reliable_suppliers: ["supplier_reviews"],
    edges.stream_item_edge_counts: ["order_items", "maintenance_logs"],
}


def write_feed_part(
    folder: Path, table_name: str, part_index: int, rows: list[dict]
) -> None:
    """Write a part file. Later parts get older mtimes to mimic copies that preserve timestamps."""
    temp_file = folder / f"{table_name}.parquet" / "_arriving"
    temp_file.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(to_arrow(table_name, rows), temp_file)
    os.utime(temp_file, (0, 1_700_000_000 - part_index * 10_000_000))
    temp_file.rename(temp_file.with_name(f"part-{part_index}.parquet"))


def delete_last_commit(output: Path) -> None:
    """Delete the last checkpoint commit to simulate a crash right after a batch was written."""
    last_commit = max(
        output.rglob("_checkpoint/commits/[0-9]*"), key=lambda file: int(file.name)
    )
    last_commit.unlink()
    last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def run_with_a_stop(spark, job, folder: Path):
    source = folder / "in"
    output = folder / "out"
    tables = make_edge_case_tables()
    for name in tables.keys() - STREAMS[job]:
        write_feed_part(source, name, 0, tables[name])
    for name in STREAMS[job]:
        write_feed_part(source, name, 0, tables[name][0::3])
        write_feed_part(source, name, 1, tables[name][1::3])
    job(spark, str(source), str(output), Pace(files_per_batch=1))
    delete_last_commit(output)
    for name in STREAMS[job]:
        write_feed_part(source, name, 2, tables[name][2::3])
    return job(spark, str(source), str(output), Pace(files_per_batch=1))


@pytest.fixture(scope="module")
def restarted(spark, tmp_path_factory):
    """Run and restart all streaming jobs concurrently, each in its own Spark session."""
    with ThreadPoolExecutor(len(STREAMS)) as pool:
        yield {
            job: pool.submit(
                run_with_a_stop, spark.newSession(), job, tmp_path_factory.mktemp("s")
            )
            for job in STREAMS
        }


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_restarted_stream_matches_batch_result(restarted, odd_feeds, job):
    reference_sql = getattr(results_sql, job.__name__.upper())
    assert_matches_sql(restarted[job].result(), reference_sql, odd_feeds)


def test_running_stream_rewrites_only_changed_buckets(spark, tmp_path):
    session = spark.newSession()
    source = tmp_path / "in"
    output = str(tmp_path / "out")
    table = get_output_table(session, output, "supplier_reliability")
    write_feed_part(source, "supply_items", 0, [])
    write_feed_part(
        source,
        "supplier_reviews",
        0,
        make_rows("review_id supplier_id", *enumerate(range(9))),
    )

    def wait_for_epoch(epoch: int) -> None:
        deadline = time.monotonic() + 180
        while not table.holds("stream", epoch):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor(1) as pool:
        trigger = Pace(interval="1 second")
        future = pool.submit(
            reviews.stream_reliable_suppliers, session, str(source), output, trigger
        )
        try:
            wait_for_epoch(0)
            old_folders = set(table.live_folders())
            write_feed_part(
                source,
                "supplier_reviews",
                1,
                make_rows("review_id supplier_id", (9, 2)),
            )
            wait_for_epoch(1)
        finally:
            for query in session.streams.active:
                query.processAllAvailable()
                query.stop()
    counts_df = future.result().select("supplier_id", "review_count")
    assert to_multiset(counts_df) == {
        (key, 2 if key == 2 else 1): 1 for key in range(9)
    }
    assert len(old_folders - set(table.live_folders())) == 1 < len(old_folders)
    assert (
        session.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None
    )
